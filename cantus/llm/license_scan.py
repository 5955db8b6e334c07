"""Which licence each file of a tree is under.

Statements about licences are taken from headers and licence files and compared with licence
templates by the cosine of their TF-IDF vectors. A file without a statement of its own inherits
the licence of the nearest directory above it that holds a licence file.

Everything is a DataFrame operation. Equal statements are compared once, however many files
carry them, and directories are resolved once for all their files.

Defined results: null and empty texts make no statement, null paths inherit nothing. Of several
statements in a file the most similar counts, then the licence that comes first by name. The
same holds for several licence files in a directory. Repeated rows stay repeated. Columns other
than the text are returned as they are, but for those that have the name of a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.llm.batches import free_name, send_if_small

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: GNU licences: identifier, name, version and date.
GNU = [
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_3 = BSD_2 + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
NAMED = ["Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "ISC", "Unlicense", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0"]
#: Usual statements of common licences: single sentences, standard headers, titles and grants of licence texts, SPDX lines.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
     "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
     "to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    *((short, GNU_HEADER.format(name, version)) for short, name, version, _ in GNU),
    *((short, f"GNU {name} Version {version}, {date}") for short, name, version, date in GNU),
    *((short, f"SPDX-License-Identifier: {short}{kind}") for short, *_ in GNU for kind in ("", "-only", "-or-later")),
    *((short, f"SPDX-License-Identifier: {short}") for short in NAMED),
]
#: Least cosine at which a statement counts as a licence.
LEAST_COSINE = 0.75
SIGNS = ["licen", "spdx", "hereby granted", "public domain", "redistribution and use"]
#: Ends of a statement: a line break, or a full stop before a capital letter.
STATEMENT_END = r"\n|(?<=[.!?])[ \t]+(?=\p{Lu})"
#: A line break inside a statement, with the comment marks of the next line.
WRAP = r"(?<![.!?\s])[ \t]*\r?\n[ \t]*[#*/;%!-]*[ \t]*(?=[\p{L}\p{N}(\"'<])"
#: Conditions that only tell the licence as a whole.
CONDITIONS = r"(?is)(redistribution and use in source.*?)(?=this software is provided|\z)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
RESULTS = {"license", "cosine", "inherited_from"}
TERM = r"([\p{L}\p{N}]+(?:\.\p{N}+)*)"


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license`` and ``statement``."""
    return spark.createDataFrame(TEMPLATES, "license string, statement string")


def _speaks_of_licences(text: Column) -> Column:
    lowered = F.lower(text)
    found = F.lit(False)
    for sign in SIGNS:
        found = found | lowered.contains(sign)
    return found


def _statements(text: Column) -> Column:
    """What a text says of licences: single lines, sentences over several lines, and whole lists of conditions."""
    parts = F.concat(F.split(text, STATEMENT_END), F.split(F.regexp_replace(text, WRAP, " "), STATEMENT_END))
    return F.array_distinct(F.concat(F.filter(parts, _speaks_of_licences), F.regexp_extract_all(text, F.lit(CONDITIONS))))


def match_statements(statements: DataFrame, templates: DataFrame) -> DataFrame:
    """The best template of each distinct ``statement`` and its cosine, where that is high enough.

    Terms are weighed by how few templates hold them, so a result doesn't depend on the other files.
    """
    texts = statements.select("statement", F.lit(None).cast("string").alias("license")).distinct().unionByName(templates.distinct())
    texts = texts.select("statement", "license", F.regexp_extract_all(F.lower("statement"), F.lit(TERM)).alias("terms"))
    counts = texts.select("statement", "license", F.explode("terms").alias("term")).groupBy("statement", "license", "term").count()
    spread = counts.filter("license is not null").groupBy("term").agg(F.count("*").alias("texts"))
    total = templates.distinct().count()
    rarity = F.log((1 + F.lit(total)) / (1 + F.coalesce("texts", F.lit(0)))) + 1
    weighed = counts.join(send_if_small(spread), "term", "left").withColumn("weight", F.col("count") * rarity)
    norms = weighed.groupBy(F.col("statement").alias("of_statement"), F.col("license").alias("of_license")).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    same = F.col("statement").eqNullSafe(F.col("of_statement")) & F.col("license").eqNullSafe(F.col("of_license"))
    unit = weighed.join(norms, same).select("statement", "license", "term", (F.col("weight") / F.col("norm")).alias("unit"))
    known = unit.filter("license is not null").selectExpr("statement AS template", "license", "term", "unit AS other")
    pairs = unit.filter("license is null").select("statement", "term", "unit").join(known, "term")
    cosines = pairs.groupBy("statement", "license", "template").agg(F.sum(F.col("unit") * F.col("other")).alias("cosine"))
    best = cosines.groupBy("statement").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "license")).alias("best"))
    return best.select("statement", F.col("best.license").alias("license"), (-F.col("best.far")).alias("cosine")).filter(
        F.col("cosine") >= LEAST_COSINE
    )


def inherit(directories: DataFrame, licences: DataFrame) -> DataFrame:
    """For each ``directory``, the licence of the nearest one at or above it that has one."""
    parts = F.split("directory", "/")
    above = directories.distinct().select("directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts"))
    above = above.withColumn("at", F.array_join(F.slice("parts", 1, F.col("depth")), "/"))
    found = above.join(licences.withColumnRenamed("directory", "at"), "at")
    nearest = found.groupBy("directory").agg(F.max_by(F.struct("at", "license"), "depth").alias("near"))
    return nearest.select("directory", F.col("near.license").alias("license"), F.col("near.at").alias("licensed_at"))


def scan_licenses(files: DataFrame, templates: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` without the text, with ``license``, ``cosine`` and ``inherited_from``.

    ``cosine`` is null where the licence is inherited, all three are null where there is none.
    """
    row, own, where = (free_name(files, n) for n in ("file_row", "own", "directory"))
    others = [c for c in files.columns if c != text and c.lower() not in RESULTS]
    slim = files.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias(row),
        F.col(f"`{path}`").alias("path"),
        F.when(_speaks_of_licences(F.col(f"`{text}`")), _statements(F.col(f"`{text}`"))).alias("statements"),
    )
    spoken = slim.filter(F.size("statements") > 0).select("path", F.explode("statements").alias("statement"))
    matched = match_statements(spoken.select("statement"), templates)
    best = F.min(F.struct((-F.col("cosine")).alias("far"), "license"))
    stated = spoken.join(matched, "statement").groupBy("path").agg(best.alias("best"))
    stated = stated.select(F.col("path").alias("of_path"), F.col("best.license").alias(own), (-F.col("best.far")).alias("cosine"))
    directory = F.regexp_replace(F.regexp_replace("path", r"[^/]*$", ""), "/$", "")
    placed = slim.select(row, "path", directory.alias(where)).join(stated, F.col("path") == F.col("of_path"), "left")
    licence_files = stated.filter(F.col("of_path").rlike(LICENCE_FILE)).withColumnRenamed("of_path", "path")
    by_directory = licence_files.groupBy(directory.alias("directory")).agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), F.col(own).alias("license"))).getField("license").alias("license")
    )
    inherited = inherit(slim.select(directory.alias("directory")).dropna(), by_directory)
    inherited = inherited.select(F.col("directory").alias("of_directory"), F.col("license").alias("above"), "licensed_at")
    done = placed.join(inherited, F.col(where) == F.col("of_directory"), "left")
    return done.select(
        f"{row}.*",
        F.coalesce(own, "above").alias("license"),
        "cosine",
        F.when(F.col(own).isNull(), F.col("licensed_at")).alias("inherited_from"),
    )
