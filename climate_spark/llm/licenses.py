"""License scans by ordered signature rules.

Rules are regular expressions on a text's words in lower case with single
spaces.  A rule runs only on texts that hold its keyword.  Where detections lie
inside one another, the rule of higher priority stands, then the longer one,
then the earlier rule, and what it covers is dropped.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.expressions import ascii_lower
from climate_spark.sources.tables import read_table

# A text is searched in parts of so many characters, each with this much of its neighbours; no match is longer.
PART, REACH = 4000, 400
# Detections are compared with those that touch the same stretch of so many characters.
STRETCH = 100

# Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# SPDX identifier | keyword | name as words
NAMES = r"""
AGPL-3.0 | affero | gnu affero general public license( version)?( v)? ?3
Apache-1.1 | apache | apache( software)? license( version)?( v)? ?1 1
Apache-2.0 | apache | apache( software)? license( version)?( v)? ?2( 0)?
Artistic-2.0 | artistic | artistic license( version)? ?2( 0)?
BlueOak-1.0.0 | oak | blue oak model license
BSD-2-Clause | bsd | (simplified|freebsd|2 clause|two clause) bsd license
BSD-3-Clause | bsd | (new|revised|modified|3 clause|three clause) bsd license
BSL-1.0 | boost | boost software license
CC0-1.0 | cc0 | cc0( 1 0)?( universal)?
CC-BY-3.0 | commons | creative commons attribution 3 0
CC-BY-4.0 | commons | creative commons attribution 4 0
CC-BY-NC-4.0 | noncommercial | creative commons attribution noncommercial 4 0
CC-BY-NC-SA-4.0 | noncommercial | creative commons attribution noncommercial sharealike 4 0
CC-BY-ND-4.0 | noderivatives | creative commons attribution noderivatives 4 0
CC-BY-SA-3.0 | sharealike | creative commons attribution sharealike 3 0
CC-BY-SA-4.0 | sharealike | creative commons attribution sharealike 4 0
CDDL-1.0 | distribution | common development and distribution license
CECILL-2.1 | cecill | cecill( free software)? license( agreement)?
CPL-1.0 | common | common public license
ECL-2.0 | educational | educational community license
EPL-1.0 | eclipse | eclipse public license( version)?( v)? ?1( 0)?
EPL-2.0 | eclipse | eclipse public license( version)?( v)? ?2( 0)?
EUPL-1.2 | european | european union public licen[cs]e
GFDL-1.3 | documentation | gnu free documentation license
GPL-1.0 | gnu | gnu general public license( version)?( v)? ?1
GPL-2.0 | gnu | gnu general public license( version)?( v)? ?2
GPL-3.0 | gnu | gnu general public license( version)?( v)? ?3
ISC | isc | isc license
LGPL-2.1 | lesser | gnu lesser general public license( version)?( v)? ?2 1
LGPL-3.0 | lesser | gnu lesser general public license( version)?( v)? ?3
LPPL-1.3c | latex | latex project public license
MIT | mit | mit license
MIT-0 | attribution | mit no attribution
MPL-1.1 | mozilla | mozilla public license( version)?( v)? ?1 1
MPL-2.0 | mozilla | mozilla public license( version)?( v)? ?2( 0)?
MS-PL | microsoft | microsoft public license
MS-RL | reciprocal | microsoft reciprocal license
MulanPSL-2.0 | mulan | mulan permissive software license
NCSA | illinois | university of illinois ncsa open source license
ODbL-1.0 | database | open database license
OFL-1.1 | font | (sil )?open font license
OpenSSL | openssl | openssl license
OSL-3.0 | open | open software license
PHP-3.01 | php | php license
PostgreSQL | postgresql | postgresql license
PSF-2.0 | python | python software foundation license
QPL-1.0 | q | q public license
Ruby | ruby | ruby license
Unlicense | unlicense | the unlicense
UPL-1.0 | universal | universal permissive license
Vim | vim | vim license
W3C | w3c | w3c software( notice and)? license
WTFPL | want | do what the fuck you want to public license
X11 | x11 | x11 license
Zlib | zlib | zlib license
ZPL-2.1 | zope | zope public license
"""

# Label | keyword | other ways to name a license: abbreviations, names without a version, variants
MENTIONS = r"""
gpl-3.0 | gplv3 | gplv3( or later)?
gpl-2.0 | gplv2 | gplv2( or later)?
gpl-3.0 | gpl | gpl (version )?(v ?)?3( 0)?
gpl-2.0 | gpl | gpl (version )?(v ?)?2( 0)?
gpl | gpl | (gnu )?gpl
gpl | gnu | gnu general public licen[cs]e
gpl | gnu | gnu public licen[cs]e
lgpl-3.0 | lgplv3 | lgplv3( or later)?
lgpl-2.1 | lgplv2 | lgplv2( 1)?( or later)?
lgpl-3.0 | lgpl | lgpl (version )?(v ?)?3( 0)?
lgpl-2.1 | lgpl | lgpl (version )?(v ?)?2 1
lgpl-2.0 | lgpl | lgpl (version )?(v ?)?2( 0)?
lgpl | lgpl | (gnu )?lgpl
lgpl | lesser | (gnu )?lesser general public licen[cs]e
lgpl-2.0 | library | gnu library general public licen[cs]e
agpl-3.0 | agplv3 | agplv3( or later)?
agpl-3.0 | agpl | agpl (version )?(v ?)?3( 0)?
agpl | agpl | (gnu )?agpl
agpl | affero | (gnu )?affero general public licen[cs]e
gfdl | gfdl | (gnu )?gfdl
gfdl-1.2 | documentation | gnu free documentation license version 1 2
apache-2.0 | apache | apache (version )?(v ?)?2( 0)?
apache-2.0 | apache2 | apache2( licen[cs]ed?)?
apache-2.0 | apachev2 | apachev2
apache-2.0 | asl | asl 2 0
apache | apache | apache( software| public)? licen[cs]e
apache | apache | apache licensed
apache-1.0 | apache | apache( software)? license( version| v)? 1 0
mit | mit | mit licen[cs]ed
mit | mit | mit licence
mit | mit | mit x11( license)?
mit | mit | mit style licen[cs]e
mit | mit | licen[cs]e mit
mit | mit | (under|uses) (the )?mit( terms)?
mit | expat | expat licen[cs]e
bsd | bsd | bsd licen[cs]ed?
bsd | bsd | bsd style( licen[cs]e)?
bsd | berkeley | berkeley software distribution licen[cs]e
bsd | bsd | licen[cs]e bsd
bsd-2-clause | bsd | bsd (2|two) clause( licen[cs]e)?
bsd-3-clause | bsd | bsd (3|three) clause( licen[cs]e)?
bsd-4-clause | bsd | bsd (4|four) clause( licen[cs]e)?
bsd-4-clause | bsd | (original|old|4 clause|four clause) bsd licen[cs]e
0bsd | 0bsd | 0bsd
0bsd | bsd | (zero clause|0 clause) bsd( licen[cs]e)?
isc | isc | isc licen[cs]ed
isc | internet | internet (systems|software) consortium licen[cs]e
mpl-2.0 | mpl | mpl (version )?(v ?)?2( 0)?
mpl-1.1 | mpl | mpl (version )?(v ?)?1 1
mpl-2.0 | mplv2 | mplv2( 0)?
mpl | mozilla | mozilla public licen[cs]e
epl-2.0 | epl | epl (version )?(v ?)?2( 0)?
epl-1.0 | epl | epl (version )?(v ?)?1( 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
cddl-1.0 | cddl | cddl( (version )?(v ?)?1( 0)?)?
cddl-1.1 | cddl | cddl (version )?(v ?)?1 1
eupl-1.2 | eupl | eupl (version )?(v ?)?1 2
eupl-1.1 | eupl | eupl (version )?(v ?)?1 1
eupl | eupl | eupl
cc0-1.0 | zero | (creative commons|cc) zero
cc-by-4.0 | cc | cc by (v ?)?4 0( international)?
cc-by-3.0 | cc | cc by (v ?)?3 0( unported)?
cc-by-2.5 | cc | cc by (v ?)?2 5
cc-by-2.0 | cc | cc by (v ?)?2 0
cc-by-sa-4.0 | cc | cc by sa (v ?)?4 0( international)?
cc-by-sa-3.0 | cc | cc by sa (v ?)?3 0( unported)?
cc-by-sa-2.5 | cc | cc by sa (v ?)?2 5
cc-by-sa-2.0 | cc | cc by sa (v ?)?2 0
cc-by-sa | cc | cc by sa
cc-by-nc-4.0 | cc | cc by nc (v ?)?4 0( international)?
cc-by-nc-3.0 | cc | cc by nc (v ?)?3 0( unported)?
cc-by-nc-2.0 | cc | cc by nc (v ?)?2 0
cc-by-nc | cc | cc by nc
cc-by-nd-4.0 | cc | cc by nd (v ?)?4 0( international)?
cc-by-nd-3.0 | cc | cc by nd (v ?)?3 0( unported)?
cc-by-nd | cc | cc by nd
cc-by-nc-sa-4.0 | cc | cc by nc sa (v ?)?4 0( international)?
cc-by-nc-sa-3.0 | cc | cc by nc sa (v ?)?3 0( unported)?
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd-4.0 | cc | cc by nc nd (v ?)?4 0( international)?
cc-by-nc-nd-3.0 | cc | cc by nc nd (v ?)?3 0( unported)?
cc-by-nc-nd | cc | cc by nc nd
cc-by | commons | creative commons attribution( licen[cs]e)?
cc-by-sa | commons | creative commons attribution share ?alike( licen[cs]e)?
cc-by-nc | commons | creative commons attribution non ?commercial( licen[cs]e)?
cc-by-nd | commons | creative commons attribution no ?deriv(ative)?s( licen[cs]e)?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike( licen[cs]e)?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(ative)?s( licen[cs]e)?
cc-by-nc-nd-4.0 | commons | creative commons attribution non ?commercial no ?deriv(ative)?s 4 0
cc | commons | creative commons licen[cs]ed?
artistic | artistic | artistic licen[cs]e
artistic-1.0 | artistic | artistic license( version)? 1 0
artistic-1.0-perl | perl | same terms as perl( itself)?
bsl-1.0 | boost | boost licen[cs]e
busl-1.1 | business | business source licen[cs]e( 1 1)?
sspl-1.0 | sspl | sspl( (v ?)?1( 0)?)?
sspl-1.0 | server | server side public licen[cs]e
elastic-2.0 | elastic | elastic licen[cs]e( 2 0)?
zlib | zlib | zlib libpng licen[cs]e
libpng-2.0 | libpng | libpng licen[cs]e
ijg | jpeg | independent jpeg group licen[cs]e
ftl | freetype | freetype (project )?licen[cs]e
ofl-1.1 | ofl | (sil )?ofl( 1 1)?
odbl-1.0 | odbl | odbl( (v ?)?1 0)?
odc-by-1.0 | data | open data commons attribution licen[cs]e
pddl-1.0 | dedication | (open data commons )?public domain dedication and licen[cs]e
ogl-uk-3.0 | government | open government licen[cs]e( v3 0)?
etalab-2.0 | etalab | etalab( open)? licen[cs]e
cdla-permissive-2.0 | permissive | community data license agreement permissive( 2 0)?
openrail | openrail | (creativeml |bigscience )?openrail( m)?
llama | llama | llama( 2| 3)? community license( agreement)?
afl-3.0 | academic | academic free licen[cs]e( (version )?(v ?)?3 0)?
apsl-2.0 | apple | apple public source licen[cs]e
ipl-1.0 | ibm | ibm public licen[cs]e
npl-1.1 | netscape | netscape public licen[cs]e
spl-1.0 | sun | sun public licen[cs]e
sissl | sun | sun industry standards source licen[cs]e
intel | intel | intel open source licen[cs]e
nasa-1.3 | nasa | nasa open source agreement
rpl-1.5 | reciprocal | reciprocal public licen[cs]e
cpal-1.0 | attribution | common public attribution licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
tcl | tcl | tcl tk licen[cs]e
curl | curl | curl licen[cs]e
unicode-3.0 | unicode | unicode licen[cs]e( agreement)?( v3)?
hpnd | historical | historical permission notice and disclaimer
beerware | beerware | beerware( licen[cs]e)?
beerware | beer | beer ware licen[cs]e
json | json | json licen[cs]e
wtfpl | wtfpl | wtfpl
unlicense | unlicense | unlicense
public-domain | domain | (in|into|to) the public domain
public-domain | domain | public domain software
osl-3.0 | osl | osl 3 0
parity-7.0.0 | parity | parity public licen[cs]e
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial licen[cs]e
"""

# Label | keyword | wording of notices and license texts
WORDINGS = r"""
MIT | granted | permission is hereby granted free of charge to any person obtaining a copy
MIT | noninfringement | fitness for a particular purpose and noninfringement in no event shall the authors
ISC | distribute | permission to use copy modify and or distribute this software for any purpose
BSD-2-Clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
BSD-3-Clause | endorse | neither the name of .{1,80} may be used to endorse or promote products
Apache-2.0 | apache | licensed under the apache license version 2 0 the license
Apache-2.0 | apache | you may obtain a copy of the license at http www apache org licenses license 2 0
GPL-2.0 | gnu | under the terms of the gnu general public license as published by the free software foundation either version 2
GPL-3.0 | gnu | under the terms of the gnu general public license as published by the free software foundation either version 3
LGPL-2.1 | lesser | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
AGPL-3.0 | affero | under the terms of the gnu affero general public license
MPL-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
EPL-2.0 | eclipse | made available under the terms of the eclipse public license
BSL-1.0 | boost | distributed under the boost software license version 1 0
Unlicense | unencumbered | this is free and unencumbered software released into the public domain
Zlib | misrepresented | the origin of this software must not be misrepresented
OFL-1.1 | font | this font software is licensed under the sil open font license
CC0-1.0 | waived | has waived all copyright and related or neighboring rights
CC-BY-4.0 | creativecommons | creativecommons org licenses by 4 0
CC-BY-SA-4.0 | creativecommons | creativecommons org licenses by sa 4 0
MIT | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
GPL-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
GPL | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
LGPL | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
GPL | gnu | you should have received a copy of the gnu general public license
LGPL | lesser | you should have received a copy of the gnu lesser general public license
AGPL-3.0 | affero | you should have received a copy of the gnu affero general public license
Apache-2.0 | warranties | distributed on an as is basis without warranties or conditions of any kind
Apache-2.0 | asf | licensed to the apache software foundation asf under one or more contributor license agreements
BSD | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
BSD | redistributions | redistributions in binary form must reproduce the above copyright notice
BSD-4-Clause | advertising | all advertising materials mentioning features or use of this software must display
BSD | bsd | use of this source code is governed by a bsd style license
MIT | mit | use of this source code is governed by an mit style license
MPL-2.0 | mozilla | you can obtain one at https? mozilla org mpl 2 0
MPL-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
CDDL-1.0 | cddl | subject to the terms of the common development and distribution license .{0,40}cddl
BSL-1.0 | boost | https? www boost org license 1 0 txt
Zlib | altered | altered source versions must be plainly marked as such
CC0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
CC-BY-3.0 | creativecommons | creativecommons org licenses by 3 0
CC-BY-SA-3.0 | creativecommons | creativecommons org licenses by sa 3 0
CC-BY-NC-4.0 | creativecommons | creativecommons org licenses by nc 4 0
CC-BY-ND-4.0 | creativecommons | creativecommons org licenses by nd 4 0
CC-BY-NC-SA-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
CC-BY-NC-ND-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
GPL-3.0 | gnu | gnu org licenses gpl 3 0
GPL-2.0 | gnu | gnu org licenses( old licenses)? gpl 2 0
LGPL-3.0 | gnu | gnu org licenses lgpl 3 0
AGPL-3.0 | gnu | gnu org licenses agpl 3 0
Unlicense | unlicense | for more information please refer to https? unlicense org
proprietary | reserved | all rights reserved( no part of .{1,80} may be reproduced)?
"""


def _rows(table: str) -> list[list[str]]:
    return [[c.strip() for c in line.split(" | ")] for line in table.strip().splitlines()]


def signature_rules() -> list[dict]:
    """All rules in order: label, keyword, priority (0 to 100) and pattern."""
    rules = []
    add = lambda label, keyword, priority, pattern: rules.append(
        {"label": label.lower(), "keyword": keyword, "priority": priority, "pattern": f"(?<= )(?:{pattern})(?= )", "place": len(rules)})
    for name, keyword, words in _rows(NAMES):
        tag = re.sub("[^a-z0-9]+", " ", name.lower())
        add(name, "spdx", 100, f"spdx license identifier {tag}( only| or later)?")
        add(name, keyword, 90, f"(licensed|released|distributed|available|published) under (the )?(terms of )?(the )?{words}")
        add(name, keyword, 80, words)
        add(name, "licenses", 70, f"(opensource|spdx) org licenses {tag}")
    for label, keyword, words in _rows(MENTIONS):
        add(label, keyword, 60, words)
    for label, keyword, words in _rows(WORDINGS):
        add(label, keyword, 95 if label != "proprietary" else 40, words)
    for words, label in PHRASES.items():
        add(label, words.split()[0], 30, words)
    return rules


def _spans(text: Column, rule: Column) -> Column:
    """Start and end of every place where the rule's pattern matches, with the rule."""
    found = F.arrays_zip(
        F.transform(F.split(text, rule["pattern"], -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), F.char_length).alias("match"),
    )
    span = lambda at, end: F.struct(at.alias("start"), end.alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority"), rule["place"].alias("place"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,label:string,priority:int,place:int>>")
    step = lambda seen, x: F.struct(
        (seen["at"] + x["gap"] + x["match"]).alias("at"),
        F.concat(seen["spans"], F.array(span(seen["at"] + x["gap"], seen["at"] + x["gap"] + x["match"]))).alias("spans"),
    )
    # The last gap has no match behind it.
    return F.aggregate(F.filter(found, lambda x: x["match"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])


def _covers(t: Column, s: Column) -> Column:
    """Whether detection ``t`` holds ``s`` and takes precedence."""
    rank = lambda x: F.struct(x["priority"], x["end"] - x["start"], -x["place"])
    return (t["start"] <= s["start"]) & (t["end"] >= s["end"]) & (rank(t) > rank(s))


def _standing(spans: Column) -> Column:
    """The detections that no other one covers."""
    stretch = lambda s: F.floor(s["start"] / STRETCH)
    touching = lambda k: F.filter(spans, lambda t: (t["start"] < (k + 1) * STRETCH) & (t["end"] > k * STRETCH))
    groups = F.transform(F.array_distinct(F.transform(spans, stretch)), lambda k: F.struct(k.alias("k"), touching(k).alias("near")))
    alone = lambda s, near: ~F.exists(near, lambda t: _covers(t, s))
    return F.flatten(F.transform(groups, lambda g: F.filter(g["near"], lambda s: (stretch(s) == g["k"]) & alone(s, g["near"]))))


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, labels, score and detections.

    ``n_base`` counts the places of the fixed phrases; ``first_word`` and
    ``last_word`` are the smallest and largest word at which one begins, null
    without any.  Detections cover one another only within a match's length, so a
    long text is judged part by part and takes time in proportion.  ``labels`` joins theirs with those of the detections left after
    suppression.  ``score`` is the highest priority of these over 100, 0 without
    any.  A null text counts as empty; repeated rows and rows without id stay.
    """
    rules = signature_rules()
    table = F.from_json(F.lit(json.dumps(rules)), "array<struct<label:string,keyword:string,priority:int,pattern:string,place:int>>")
    keywords = F.split(F.lit(",".join(sorted({r["keyword"] for r in rules}))), ",")
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    words = F.filter(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    any_found = F.size("found") > 0
    chosen = F.filter(table, lambda r: F.array_contains("found", r["keyword"]))
    beside = lambda i: F.coalesce(F.get("parts", i), F.lit(""))
    widened = F.transform("parts", lambda part, i: F.concat(F.right(beside(i - 1), F.lit(REACH)), part, F.left(beside(i + 1), F.lit(REACH))))
    lead = lambda i: F.when(i > 0, REACH).otherwise(0)
    own = lambda s, i: (s["start"] >= lead(i)) & (s["start"] < lead(i) + PART)
    moved = lambda s, i: s.withField("start", s["start"] + i * PART - lead(i)).withField("end", s["end"] + i * PART - lead(i))
    whole = lambda choose: F.flatten(
        F.transform("every", lambda spans, i: F.transform(F.filter(choose(spans), lambda s: own(s, i)), lambda s: moved(s, i)))
    )
    word_at = lambda start: F.char_length(F.regexp_replace(F.substring("line", F.lit(1), start), "[^ ]+", "")) - 1
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        docs.select(F.col(id_col).alias("id"), words.alias("words"))
        .select("id", F.size("words").cast("long").alias("n_words"), "words", F.array_intersect("words", keywords).alias("found"))
        .select("id", "n_words", "found", F.when(any_found, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))).alias("line"))
        .select("*", F.regexp_extract_all("line", F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)).alias("parts"))
        .select("id", "n_words", "line", F.transform(widened, lambda part: F.flatten(F.transform(chosen, lambda r: _spans(part, r)))).alias("every"))
        .select(
            "id",
            "n_words",
            "line",
            whole(lambda spans: F.filter(spans, lambda s: s["place"] >= len(rules) - len(PHRASES))).alias("base"),
            whole(_standing).alias("detections"),
        )
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.greatest(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
            word_at(F.array_min("base.start")).cast("long").alias("first_word"),
            word_at(F.array_max("base.start")).cast("long").alias("last_word"),
            F.coalesce(joined(F.col("base.label")), F.lit("")).alias("base_labels"),
            F.coalesce(joined(F.concat("base.label", "detections.label")), F.lit("")).alias("labels"),
            F.coalesce(F.array_max("detections.priority") / 100, F.lit(0.0)).alias("score"),
            "detections",
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and detections of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).drop("detections")
