"""Find licence notices in documents by their likeness to templates.

The text is one sequence of words, whatever its line breaks, and a passage names a licence if
the Dice coefficient of its word bigrams and a template's is high enough.  The best passages
start and end with a run of bigrams that the template has too: adding such a bigram never
lowers the coefficient, and dropping any other at an end raises it.  So only passages between
such runs are compared, and only with templates of which the text holds enough bigrams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.quality_rules import let
from farpoint.session import read_table

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
MIT_WARRANTY = """The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other
dealings in the Software."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""
BSD_WARRANTY = """ This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not
limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract,
strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of
such damage."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies. The software is provided "as is" and the author disclaims all warranties with regard to
this software including all implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious
action, arising out of or in connection with the use or performance of this software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain
a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under
the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by the Free
Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be
useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public
License for more details. You should have received a copy of the GNU {0}General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You
can obtain one at https://mozilla.org/MPL/2.0/."""

# SPDX identifiers and wordings by which texts name or grant the licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_WARRANTY}"),
    ("BSD-2-Clause", BSD_2),
    ("BSD-2-Clause", BSD_2 + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", BSD_3 + BSD_WARRANTY),
    ("ISC", ISC),
    ("Apache-2.0", APACHE),
    ("GPL-2.0-or-later", GPL.format("", 2)),
    ("GPL-3.0-or-later", GPL.format("", 3)),
    ("LGPL-3.0-or-later", GPL.format("Lesser ", 3)),
    ("AGPL-3.0-or-later", GPL.format("Affero ", 3)),
    ("MPL-2.0", MPL),
]


def bigrams(text: Column) -> Column:
    """Hashes of the word bigrams of ``text`` in order, lower-cased and without punctuation; one word has none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = lambda w: F.when(F.size(w) > 1, F.transform(F.slice(w, 2, F.size(w)), lambda x, i: F.xxhash64(F.get(w, i), x)))
    return F.coalesce(let(words, pairs), F.array().cast("array<long>"))


def template_bigrams(spark: SparkSession) -> list[Row]:
    """``license, length, template`` for each of ``TEMPLATES``: its number of bigrams and the distinct ones."""
    rows = spark.createDataFrame(TEMPLATES, "license string, text string").select("license", bigrams(F.col("text")).alias("all"))
    return rows.select("license", F.size("all").alias("length"), F.array_distinct("all").alias("template")).collect()


def _passages(pairs: Column, hits: Column, row: Row, least: float) -> Column:
    """The best passage from each run of the template's bigrams on, if it reaches ``least``."""
    ratio = least / (2 - least)
    fewest, longest = math.ceil(len(row.template) * ratio - 1e-9), math.floor(row.length / ratio + 1e-9)
    template = F.lit(row.template)

    def passage(start: Column, end: Column) -> Column:
        def compared(found: Column) -> Column:
            shared = F.size(F.array_intersect(found, template))
            dice = shared * 2 / (F.size(found) + len(row.template))
            return F.struct(dice.alias("dice"), shared.alias("shared"), start["at"].alias("start"), end["at"].alias("end"), F.lit(row.license).alias("license"))

        return let(F.array_distinct(F.slice(pairs, start["at"] + 1, end["at"] - start["at"] + 1)), compared)

    def between(at: Column) -> Column:
        places = F.transform(at, lambda x, k: F.struct(x.alias("at"), k.alias("k")))
        starts = F.filter(places, lambda x: (x["k"] == 0) | (F.get(at, x["k"] - 1) < x["at"] - 1))
        ends = F.filter(places, lambda x: (x["k"] == F.size(at) - 1) | (F.get(at, x["k"] + 1) > x["at"] + 1))
        near = lambda s: F.filter(ends, lambda e: (e["k"] - s["k"] + 1 >= fewest) & (e["at"] - s["at"] < longest))
        return F.filter(F.transform(starts, lambda s: F.array_max(F.transform(near(s), lambda e: passage(s, e)))), lambda x: x["dice"] >= least)

    own = F.filter(hits, lambda i: F.get(pairs, i).isin(row.template))
    return let(own, lambda at: F.when(F.size(at) >= fewest, between(at)))


def scan_licenses(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """``doc_id, license, dice, n_notices`` for every ``doc_id, text`` row.

    ``license`` is named by the passage most like a template, ties going to the first name;
    passages inside one that shares more with its own template don't count.  ``n_notices``
    is the greatest number of passages with a coefficient of ``least`` or more that don't
    overlap.  Documents without any, NULL texts too, have a NULL licence and 0.  Other
    columns are ignored.
    """
    templates = template_bigrams(docs.sparkSession)
    known = sorted({pair for row in templates for pair in row.template})
    fewest = min(math.ceil(len(row.template) * least / (2 - least) - 1e-9) for row in templates)
    # Unnesting a row by a generator keeps the optimiser from computing it once per use.
    once = lambda rows, value, name: rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))
    rows = once(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), bigrams(F.col("text")), "pairs").drop("text")
    places = F.filter(F.transform("pairs", lambda pair, i: F.when(pair.isin(known), i)), lambda i: i.isNotNull())
    rows = once(rows, places, "hits")
    each = F.array(*(_passages(F.col("pairs"), F.col("hits"), row, least) for row in templates))
    found = F.when(F.size("hits") >= fewest, F.flatten(F.filter(each, lambda x: x.isNotNull())))
    rows = once(rows, found, "found").drop("pairs", "hits")
    inside = lambda x, y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (y["shared"] > x["shared"])
    rows = once(rows, F.filter("found", lambda x: ~F.exists("found", lambda y: inside(x, y))), "notices")
    best = F.array_min(F.transform("notices", lambda x: F.struct((-x["dice"]).alias("less"), x["license"].alias("license"))))
    by_end = F.array_sort(F.transform("notices", lambda x: F.struct(x["end"].alias("end"), x["start"].alias("start"))))
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("n"))
    count = F.aggregate(by_end, start, lambda s, x: F.when(x["start"] > s["end"], F.struct(x["end"].alias("end"), (s["n"] + 1).alias("n"))).otherwise(s), lambda s: s["n"])
    return rows.select("doc_id", best["license"].alias("license"), (-best["less"]).alias("dice"), F.coalesce(count, F.lit(0)).alias("n_notices"))


def document_licenses(spark, folder: str) -> DataFrame:
    """The licence notices of all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
