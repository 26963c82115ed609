"""Licences named or quoted in texts, recognised by their sentences.

Texts are cut into sentences; known licence sentences become identifiers, and the identifiers of a text in order
are matched against rules, each a sequence that stands for one licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.sources.tables import read_table

#: Names of licences as grants use them ("licensed under the ..."), by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPL 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
#: Creative Commons licences by the letters in their names, as words in their order.
COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
COMMONS_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

#: Sentences of licence texts and notices.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
}
#: Sequences of sentences that stand for a licence. A rule hides those whose sequence is the start of its own.
RULES = {
    "MIT": ["mit-grant", "mit-notice"],
    "ISC": ["isc-grant"],
    "BSD-2-Clause": ["bsd-grant", "bsd-source", "bsd-binary"],
    "BSD-3-Clause": ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"],
    "GPL-3.0-or-later": ["gpl-free"],
    "GPL-2.0-or-later": ["gpl2-free"],
    "MPL-2.0": ["mpl-subject"],
    "Unlicense": ["unlicense-free"],
}

#: Sentences that stand for a licence by themselves: standard notices, and how the licences' own texts begin.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL-2.0-only": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0-only": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1-only": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0-only": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0/"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."],
}
#: GNU licences with their versions; their notices allow one version, or later ones too.
GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
SPDX = "SPDX-License-Identifier: "
NAMED = "Licensed under the "

#: What every known sentence contains, so that only texts with such words are cut up.
HINT = r"(?i)licen[cs]|permission|redistribut|public domain|cc0|gpl|unencumbered|commons|cc[^\p{L}\p{N}]+by|under (?:the |an? )?(?:mit|isc|apache|bsd|mpl|epl|bsl)\b"
#: A grant: what comes before it, and the words behind "under".
GRANT = r"^(.*?)\b(?:available|provided|licensed|released|distributed|published) under (?:the terms of )?(?:the |an? )?(.*)$"
DENIAL = r"\b(?:not|never|no longer|cannot|isn t|aren t|wasn t)\b"


def _plain(text: Column) -> Column:
    """Lower-case words and numbers with single spaces."""
    text = F.regexp_replace(F.replace(F.lower(text), F.lit("https:"), F.lit("http:")), r"(?<=\d)\+", " or later")
    return F.replace(F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit("licence"), F.lit("license"))


def _normalised(text: Column, names: str) -> Column:
    """The sentences that a sentence stands for: "under" and a name for each licence that it grants, else its own words."""
    plain = _plain(text)
    behind = F.regexp_extract(plain, GRANT, 2)
    granted = F.array_distinct(F.regexp_extract_all(behind, F.lit(names), F.lit(1)))
    denied = F.regexp_extract(plain, GRANT, 1).rlike(DENIAL)
    return F.when((behind == "") | denied, F.array(plain)).when(F.size(granted) > 0, F.transform(granted, lambda name: F.concat(F.lit("under "), name))).otherwise(F.array(F.concat(F.lit("under "), behind)))


def _any_name(sentences: list[tuple[str, str]]) -> str:
    """A pattern of all licence names as normalised texts hold them, longer ones first."""
    names = {" ".join(re.findall("[a-z0-9]+", text.removeprefix(NAMED).lower())).replace("licence", "license") for _, text in sentences if text.startswith(NAMED)}
    return rf"\b({'|'.join(sorted(names, key=lambda name: (-len(name), name)))})\b"


def known_sentences() -> tuple[list[tuple[str, str]], dict[str, list[str]]]:
    """All known sentences as (identifier, sentence), and all rules: those above and one for each named licence."""
    named = {k: list(v) for k, v in NAMES.items()}
    for kind in COMMONS_KINDS:
        words = "-".join(COMMONS[x] for x in kind.split("-"))
        for version in COMMONS_VERSIONS:
            long = f"Creative Commons {words} {version}"
            named[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"CC-{kind}-{version}", long, f"{long} International License", f"{long} License"]
    notices = {k: list(v) for k, v in NOTICES.items()}
    for short, (long, versions) in GNU.items():
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            short_names = [f"{gnu}{short}{v}{number}" for gnu in ("", "GNU ") for v in (" v", "v", " version ", " ") for number in {version, licence.split("-")[1]}]
            named[f"{licence}-only"] = list(dict.fromkeys(named[f"{licence}-only"] + short_names))
            named[f"{licence}-or-later"] = [f"{name} {later}" for name in named[f"{licence}-only"] for later in ("or later", "or any later version", "or (at your option) any later version")]
            notices.setdefault(f"{licence}-only", []).append(f"{SPDX}{licence}")
            for what in ("program", "library"):
                free = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {long} Public License"
                by = "as published by the Free Software Foundation"
                notices[f"{licence}-only"] += [f"{free} version {version} {by}.", f"{free} {by}, version {version} of the License."]
                notices.setdefault(f"{licence}-or-later", []).append(f"{free} {by}, either version {version} of the License, or (at your option) any later version.")
    for licence in {*named, *RULES}:
        named.setdefault(licence, [])
        notices.setdefault(licence, []).extend([SPDX + licence, f"License: {licence}", f"Licensed under {licence}.", *(f"License: {name}" for name in named[licence])])
    sentences = [(name, text) for name, text in SENTENCES.items()]
    sentences += [(f"under-{licence}", text) for licence, texts in notices.items() for text in texts]
    sentences += [(f"under-{licence}", f"{NAMED}{name}.") for licence, names in named.items() for name in names]
    return sentences, RULES | {f"{licence}/named": [f"under-{licence}"] for licence in named}


def find_licences(documents: DataFrame) -> DataFrame:
    """Adds ``licences`` (SPDX identifiers, sorted), ``sentences`` and ``n_unknown`` to every document.

    Sentences end with punctuation before white space, an empty line or a dated copyright line, or with each line; a text is read both ways, so wrapped notices and single
    lines are found alike. ``sentences`` holds the identifiers of the known ones in order, ``n_unknown`` counts
    lines that speak of a licence without being known. The rules match without gaps. Null and empty texts have
    none. A sentence that grants several licences names them all; one that denies a grant names none. Equal rows get equal results. Other columns pass through, but for those with the names of new ones.
    """
    known, rules = known_sentences()
    names = _any_name(known)
    spark = documents.sparkSession
    columns = [f"`{c}`" for c in documents.columns if c not in ("licences", "sentences", "n_unknown")]
    table = spark.createDataFrame(known, "id string, known string").select("id", F.explode(_normalised(F.col("known"), names)).alias("sentence")).groupBy("sentence").agg(F.min("id").alias("id"))

    keyed = documents.select(F.xxhash64("text").alias("licence_key"), "text", F.struct(*columns).alias("document"))
    texts = keyed.where(F.col("text").rlike(HINT)).groupBy("licence_key").agg(F.first("text").alias("text"))
    listed = F.regexp_replace("text", r"[ )]+(?:OR|AND|WITH)[ (]+(?<=SPDX-License-Identifier:[^\r\n]{0,200})", "\n" + SPDX)
    lines = F.split(listed, r"[\r\n]+")
    owned = F.regexp_replace("text", r"(?im)^([^\p{L}\p{N}\r\n]*(?:copyright|\(c\)|©)[^\r\n]*\b(?:19|20)\d\d\b[^\r\n]*)$", "$1.")
    blocks = F.regexp_replace(owned, r"(?>\r\n|\r|\n)[^\p{L}\p{N}\r\n]*(?>\r\n|\r|\n)[^\p{L}\p{N}]*", ". ")
    wrapped = F.split(F.regexp_replace(blocks, r"\s*[\r\n]+[\s#*/;]*", " "), r"(?<=[.:!?])(?<!\bv\.|free software:)\s+(?=\S)")
    cut = texts.select("licence_key", F.explode(F.array(F.struct(F.lit("line").alias("way"), lines.alias("parts")), F.struct(F.lit("text").alias("way"), wrapped.alias("parts")))).alias("read"))
    parts = cut.select("licence_key", "read.way", F.posexplode("read.parts").alias("place", "part")).where(F.col("part").rlike(HINT) | F.col("part").rlike("(?i)copyright"))
    found = parts.withColumn("sentence", F.explode(_normalised(F.col("part"), names))).join(table, "sentence", "left")
    unknown = (F.col("way") == "line") & F.col("id").isNull() & F.col("sentence").rlike(r"\blicen[cs]e")
    order = F.array_sort(F.collect_set(F.when(F.col("id").isNotNull(), F.struct("place", "id"))))
    read = found.groupBy("licence_key", "way").agg(F.transform(order, lambda x: x["id"]).alias("ids"), F.count_if(unknown).alias("n_unknown"))

    text = F.concat(F.lit("|"), F.array_join("ids", "|"), F.lit("|"))
    marks = F.array(*(F.struct(F.lit(name.removesuffix("/named")).alias("name"), F.lit("|" + "|".join(ids) + "|").alias("ids")) for name, ids in rules.items()))
    hits = F.filter(marks, lambda r: F.contains(text, r["ids"]))
    hits = F.filter(hits, lambda r: ~F.exists(hits, lambda o: (o["ids"] != r["ids"]) & F.startswith(o["ids"], r["ids"])))
    matched = read.withColumn("hits", F.transform(hits, lambda r: r["name"]))
    by_way = lambda way: F.flatten(F.collect_list(F.when(F.col("way") == way, F.col("hits"))))
    matched = matched.groupBy("licence_key").agg(
        by_way("text").alias("whole"), by_way("line").alias("lines"), F.max(F.struct(F.size("ids").alias("n"), "ids"))["ids"].alias("sentences"), F.sum("n_unknown").alias("n_unknown"))
    # Where a notice is wrapped before "or later", its first line alone seems to allow one version only.
    broken = lambda licence: F.exists("whole", lambda other: (other != licence) & (other == F.regexp_replace(licence, "-only$", "-or-later")))
    matched = matched.withColumn("licences", F.array_sort(F.array_union("whole", F.filter("lines", lambda licence: ~broken(licence)))))
    none = F.array().cast("array<string>")
    return keyed.join(matched, "licence_key", "left").select("document.*", F.coalesce("licences", none).alias("licences"), F.coalesce("sentences", none).alias("sentences"), F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
