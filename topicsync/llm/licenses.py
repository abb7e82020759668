"""License notices in documents, found with built-in expressions alone.

A text is a row of shingles of five words. Its windows of ``WINDOW`` shingles
begin at every second one and so overlap. Each window has one MinHash value for
each of ``BANDS`` permutations; a window that shares a value with a window of a
template retrieves that template. Templates are cut at every shingle, so an
unchanged stretch of ``WINDOW + 1`` shingles holds a window that equals one of the
template's and always shares all values; a window with three quarters of its
shingles in common does so with probability 1 - 0.4^4 = 0.97 or more. A template
shorter than a window is retrieved by its single shingles.

What was retrieved is verified: the share of the template's shingles that stand
near the window must reach ``min_containment``. Licenses often differ in a few
words only. So for every similar notice of another license, half of the shingles
that the template has and the other notice lacks must be there too.

Results for odd input: NULL, empty and very short texts have no notices.
Repeated rows are each reported. A notice that a text repeats is reported once,
where it is most complete, and first where equal. Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.session import prepare

WORDS = 5
WINDOW = 4
STRIDE = 2
BANDS = 4
MIN_CONTAINMENT = 0.8

_GNU_HEADER = ("it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, "
               "or (at your option) any later version")
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation \
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, \
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished \
to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies \
or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, \
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT \
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT \
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
_BSD_CLAUSES = _BSD_START + """ the following conditions are met: \
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. \
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer \
in the documentation and/or other materials provided with the distribution. """
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote \
products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, \
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. \
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR \
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; \
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING \
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Usual notices of each license, one to a line: short statements, file headers, short licenses
#: as a whole and the titles of long ones. The start that BSD licenses share names none of them.
NOTICES = {
    "MIT": """Released under the MIT License.
Licensed under the MIT License.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
""" + _MIT,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
Apache License Version 2.0, January 2004""",
    "GPL-2.0": f"""This work is licensed under the GNU General Public License, version 2.
{_GNU_HEADER.format("General Public License", "2")}
it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation
GNU GENERAL PUBLIC LICENSE Version 2, June 1991""",
    "GPL-3.0": f"""This work is licensed under the GNU General Public License, version 3.
{_GNU_HEADER.format("General Public License", "3")}
it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation
GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007""",
    "LGPL-2.0": f"""{_GNU_HEADER.format("Library General Public License", "2")}
GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991""",
    "LGPL-2.1": f"""This work is licensed under the GNU Lesser General Public License, version 2.1.
{_GNU_HEADER.format("Lesser General Public License", "2.1")}
GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999""",
    "LGPL-3.0": f"""This work is licensed under the GNU Lesser General Public License, version 3.
{_GNU_HEADER.format("Lesser General Public License", "3")}
GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007""",
    "AGPL-3.0": f"""This work is licensed under the GNU Affero General Public License, version 3.
{_GNU_HEADER.format("Affero General Public License", "3")}
GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007""",
    "BSD": _BSD_START,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
Mozilla Public License Version 2.0""",
    "CC-BY-4.0": """Licensed under CC BY 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.
Creative Commons Attribution 4.0 International Public License""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.
Creative Commons Attribution-ShareAlike 4.0 International Public License""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
Creative Commons Attribution-NonCommercial 4.0 International Public License""",
}


def with_shingles(rows: DataFrame, text_col: str, into: str) -> DataFrame:
    """The rows with hashes of all runs of five words in ``into``, or NULL if there are fewer words.

    Words are runs of letters and digits in lower case. They are a column of
    their own first, so a text is split once and not for each run.
    """
    words = F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), "")
    runs = F.transform(F.sequence(F.lit(0), F.size("__words") - WORDS),
                       lambda i: F.xxhash64(*(F.get("__words", i + k) for k in range(WORDS))))
    return (rows.withColumn("__words", words)
            .withColumn(into, F.when(F.size("__words") >= WORDS, runs)).drop("__words"))


def _value(held: Column, at: Column, band: int) -> Column:
    """The MinHash value of the window that begins ``at``; a text's last windows are shorter."""
    return F.least(*(F.xxhash64(F.get(held, at + k), F.lit(band)) if k == 0 else
                     F.when(at + k < F.size(held), F.xxhash64(F.get(held, at + k), F.lit(band))) for k in range(WINDOW)))


def templates(spark: SparkSession, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``license``, ``template``, its ``parts`` (the hashes of its shingles) and ``telling``.

    ``telling`` has the parts that set the template apart from each similar one of another license.
    """
    rows = [(name, line) for name, lines in notices.items() for line in lines.splitlines() if line.strip()]
    lines = spark.createDataFrame(rows, "license string, template string")
    made = with_shingles(lines, "template", "parts").where("parts is not null")
    other = made.select(F.col("license").alias("other"), F.col("parts").alias("others"))
    lacking = F.array_except("parts", "others")
    similar = (F.col("license") != F.col("other")) & (2 * F.size(lacking) <= F.size("parts")) & (F.size(lacking) > 0)
    return (made.crossJoin(F.broadcast(other)).groupBy("license", "template", "parts")
            .agg(F.collect_set(F.when(similar, lacking)).alias("telling")))


def _sketches(notices: DataFrame) -> DataFrame:
    """``band`` and ``value`` of every window of the templates; band -1 has the shingles of short ones."""
    places = notices.select("*", F.posexplode("parts").alias("at", "part"))
    long = F.size("parts") >= WINDOW
    values = F.when(~long, F.array(F.struct(F.lit(-1).alias("band"), F.col("part").alias("value")))).when(
        F.col("at") <= F.size("parts") - WINDOW,
        F.array(*(F.struct(F.lit(b).alias("band"), _value(F.col("parts"), F.col("at"), b).alias("value")) for b in range(BANDS))))
    return places.select("license", "template", "parts", "telling", F.explode(values).alias("sketch")).select(
        "license", "template", "parts", "telling", "sketch.band", "sketch.value").distinct()


def find_notices(docs: DataFrame, notices: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                 min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``id``, ``license``, ``containment``, ``first_word`` and ``notice`` of the licenses found in each row."""
    spark = prepare(docs.sparkSession)
    sketches = _sketches(templates(spark) if notices is None else notices)
    # The templates are a short list that the caller states, not data that grows.
    known: dict[int, list[int]] = {b: [] for b in range(-1, BANDS)}
    for band, value in sketches.select("band", "value").distinct().collect():
        known[band].append(value)

    # The number keeps repeated ids apart. As it depends on the row's place, it also keeps later
    # conditions on the shingles from being moved before them, where each would make them anew.
    texts = with_shingles(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "held")
    places = (texts.select(F.monotonically_increasing_id().alias("row"), "id", "held")
              .select("row", "id", "held", F.explode(F.sequence(F.lit(0), F.size("held") - 1)).alias("at")))
    at, held = F.col("at"), F.col("held")
    shared = F.get(held, at).isin(known[-1]) if known[-1] else F.lit(False)
    window = F.lit(False)
    for band in range(BANDS):
        window = window | _value(held, at, band).isin(known[band])
    found = places.where(shared | ((at % STRIDE == 0) & window))
    values = F.array(F.struct(F.lit(-1).alias("band"), F.get(held, at).alias("value")),
                     *(F.struct(F.lit(b).alias("band"), _value(held, at, b).alias("value")) for b in range(BANDS)))
    retrieved = (found.select("row", "id", "held", "at", F.explode(values).alias("sketch"))
                 .select("row", "id", "held", "at", "sketch.band", "sketch.value")
                 .join(F.broadcast(sketches), ["band", "value"]))
    # The notice lies within its own length of the window, on either side.
    start = F.greatest(at - F.size("parts") + 1, F.lit(0))
    near = F.slice(held, start + 1, 2 * F.size("parts") + WINDOW)
    common = F.array_intersect("parts", near)
    told = F.forall("telling", lambda own: 2 * F.size(F.array_intersect(own, near)) >= F.size(own))
    checked = retrieved.where(told).select(
        "row", "id", "license", "template", F.size(common).alias("common"), (F.size(common) / F.size(F.array_distinct("parts"))).alias("containment"),
        (start + F.array_position(near, F.get(F.array_intersect(near, "parts"), F.lit(0))) - 1).alias("first_word"))
    # Notices that begin at the same word are variants of each other: the one with most of the text counts.
    variant = F.max(F.struct("common", "containment", F.length("template").alias("length"), "license", "template")).alias("own")
    best = F.max(F.struct("own.containment", (-F.col("first_word")).alias("back"), "own.template")).alias("best")
    return (checked.where(F.col("containment") >= min_containment).groupBy("row", "id", "first_word").agg(variant)
            .groupBy("row", "id", "own.license").agg(best)
            .select("id", "license", "best.containment", (-F.col("best.back")).alias("first_word"),
                    F.col("best.template").alias("notice")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
