"""Phrase places against a plain search, and detections that cover one another."""

from __future__ import annotations

import re

from climate_spark.llm import licenses

# Made up for the tests.
TEXTS = [
    None, "", "nothing here", "x" * 60000,
    "This is under the MIT License. Or the mit-license, CC BY; cc by cc by!",
    "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "SPDX-License-Identifier: GPL-3.0-only\nGNU General Public License v3, GNU GENERAL PUBLIC LICENSE",
    "été apache license gnu mit licenses",
    "permission is hereby granted, free of charge, to any person obtaining a copy. All rights reserved.",
]

# Label | how texts mention the license; each rule written by hand has its line, in the order of the rules.
MENTIONS = r"""
AGPL-3.0 | GNU Affero General Public License v3
Apache-1.1 | Apache Software License, Version 1.1
Apache-2.0 | Apache License, Version 2.0
Artistic-2.0 | Artistic License 2.0
BlueOak-1.0.0 | Blue Oak Model License
BSD-2-Clause | Simplified BSD License
BSD-3-Clause | New BSD License
BSL-1.0 | Boost Software License
CC0-1.0 | CC0 1.0 Universal
CC-BY-3.0 | Creative Commons Attribution 3.0
CC-BY-4.0 | Creative Commons Attribution 4.0
CC-BY-NC-4.0 | Creative Commons Attribution-NonCommercial 4.0
CC-BY-NC-SA-4.0 | Creative Commons Attribution-NonCommercial-ShareAlike 4.0
CC-BY-ND-4.0 | Creative Commons Attribution-NoDerivatives 4.0
CC-BY-SA-3.0 | Creative Commons Attribution-ShareAlike 3.0
CC-BY-SA-4.0 | Creative Commons Attribution-ShareAlike 4.0
CDDL-1.0 | Common Development and Distribution License
CECILL-2.1 | CeCILL Free Software License Agreement
CPL-1.0 | Common Public License
ECL-2.0 | Educational Community License
EPL-1.0 | Eclipse Public License v1.0
EPL-2.0 | Eclipse Public License 2.0
EUPL-1.2 | European Union Public Licence
GFDL-1.3 | GNU Free Documentation License
GPL-1.0 | GNU General Public License version 1
GPL-2.0 | GNU General Public License v2
GPL-3.0 | GNU General Public License v3
ISC | ISC License
LGPL-2.1 | GNU Lesser General Public License v2.1
LGPL-3.0 | GNU Lesser General Public License v3
LPPL-1.3c | LaTeX Project Public License
MIT | MIT License
MIT-0 | MIT No Attribution
MPL-1.1 | Mozilla Public License 1.1
MPL-2.0 | Mozilla Public License, version 2.0
MS-PL | Microsoft Public License
MS-RL | Microsoft Reciprocal License
MulanPSL-2.0 | Mulan Permissive Software License
NCSA | University of Illinois/NCSA Open Source License
ODbL-1.0 | Open Database License
OFL-1.1 | SIL Open Font License
OpenSSL | OpenSSL License
OSL-3.0 | Open Software License
PHP-3.01 | PHP License
PostgreSQL | PostgreSQL License
PSF-2.0 | Python Software Foundation License
QPL-1.0 | Q Public License
Ruby | Ruby License
Unlicense | The Unlicense
UPL-1.0 | Universal Permissive License
Vim | Vim License
W3C | W3C Software Notice and License
WTFPL | Do What The Fuck You Want To Public License
X11 | X11 License
Zlib | zlib License
ZPL-2.1 | Zope Public License
gpl-3.0 | GPLv3
gpl-2.0 | released as GPLv2 or later
gpl-3.0 | GPL-3.0
gpl-2.0 | GPL version 2
gpl | under the GNU GPL
gpl | GNU General Public Licence
gpl | GNU Public License
lgpl-3.0 | LGPLv3
lgpl-2.1 | LGPLv2.1
lgpl-3.0 | LGPL 3.0
lgpl-2.1 | LGPL v2.1
lgpl-2.0 | LGPL-2.0
lgpl | under the LGPL
lgpl | GNU Lesser General Public License
lgpl-2.0 | GNU Library General Public License
agpl-3.0 | AGPLv3
agpl-3.0 | AGPL-3.0
agpl | GNU AGPL
agpl | GNU Affero General Public License
gfdl | GNU GFDL
gfdl-1.2 | GNU Free Documentation License, Version 1.2
apache-2.0 | Apache 2.0
apache-2.0 | Apache2 licensed
apache-2.0 | ApacheV2
apache-2.0 | ASL 2.0
apache | Apache Software License
apache | Apache-licensed
apache-1.0 | Apache License 1.0
mit | MIT licensed
mit | MIT Licence
mit | MIT/X11 license
mit | MIT-style license
mit | License: MIT
mit | available under MIT
mit | Expat License
bsd | BSD license
bsd | BSD-style
bsd | Berkeley Software Distribution license
bsd | License: BSD
bsd-2-clause | BSD 2-Clause
bsd-3-clause | BSD-3-Clause
bsd-4-clause | BSD 4-Clause License
bsd-4-clause | original BSD license
0bsd | 0BSD
0bsd | Zero-Clause BSD
isc | ISC licensed
isc | Internet Systems Consortium license
mpl-2.0 | MPL 2.0
mpl-1.1 | MPL 1.1
mpl-2.0 | MPLv2
mpl | Mozilla Public License
epl-2.0 | EPL-2.0
epl-1.0 | EPL v1.0
epl | Eclipse Public License
edl-1.0 | Eclipse Distribution License
cddl-1.0 | CDDL 1.0
cddl-1.1 | CDDL v1.1
eupl-1.2 | EUPL-1.2
eupl-1.1 | EUPL v1.1
eupl | EUPL
cc0-1.0 | Creative Commons Zero
cc-by-4.0 | CC BY 4.0
cc-by-3.0 | CC-BY 3.0
cc-by-2.5 | CC BY 2.5
cc-by-2.0 | CC BY 2.0
cc-by-sa-4.0 | CC BY-SA 4.0
cc-by-sa-3.0 | CC BY-SA 3.0
cc-by-sa-2.5 | CC BY-SA 2.5
cc-by-sa-2.0 | CC BY-SA 2.0
cc-by-sa | CC-BY-SA
cc-by-nc-4.0 | CC BY-NC 4.0
cc-by-nc-3.0 | CC BY-NC 3.0
cc-by-nc-2.0 | CC BY-NC 2.0
cc-by-nc | CC BY-NC
cc-by-nd-4.0 | CC BY-ND 4.0
cc-by-nd-3.0 | CC BY-ND 3.0
cc-by-nd | CC BY-ND
cc-by-nc-sa-4.0 | CC BY-NC-SA 4.0
cc-by-nc-sa-3.0 | CC BY-NC-SA 3.0
cc-by-nc-sa | CC BY-NC-SA
cc-by-nc-nd-4.0 | CC BY-NC-ND 4.0
cc-by-nc-nd-3.0 | CC BY-NC-ND 3.0
cc-by-nc-nd | CC BY-NC-ND
cc-by | Creative Commons Attribution License
cc-by-sa | Creative Commons Attribution-ShareAlike License
cc-by-nc | Creative Commons Attribution-NonCommercial
cc-by-nd | Creative Commons Attribution-NoDerivs
cc-by-nc-sa | Creative Commons Attribution-NonCommercial-ShareAlike
cc-by-nc-nd | Creative Commons Attribution-NonCommercial-NoDerivatives
cc-by-nc-nd-4.0 | Creative Commons Attribution-NonCommercial-NoDerivatives 4.0
cc | Creative Commons license
artistic | Artistic License
artistic-1.0 | Artistic License 1.0
artistic-1.0-perl | under the same terms as Perl itself
bsl-1.0 | Boost license
busl-1.1 | Business Source License 1.1
sspl-1.0 | SSPL
sspl-1.0 | Server Side Public License
elastic-2.0 | Elastic License 2.0
zlib | zlib/libpng license
libpng-2.0 | libpng License
ijg | Independent JPEG Group License
ftl | FreeType License
ofl-1.1 | SIL OFL 1.1
odbl-1.0 | ODbL
odc-by-1.0 | Open Data Commons Attribution License
pddl-1.0 | Public Domain Dedication and License
ogl-uk-3.0 | Open Government Licence v3.0
etalab-2.0 | Etalab Open License
cdla-permissive-2.0 | Community Data License Agreement - Permissive 2.0
openrail | CreativeML OpenRAIL-M
llama | Llama 2 Community License
afl-3.0 | Academic Free License v3.0
apsl-2.0 | Apple Public Source License
ipl-1.0 | IBM Public License
npl-1.1 | Netscape Public License
spl-1.0 | Sun Public License
sissl | Sun Industry Standards Source License
intel | Intel Open Source License
nasa-1.3 | NASA Open Source Agreement
rpl-1.5 | Reciprocal Public License
cpal-1.0 | Common Public Attribution License
sleepycat | Sleepycat License
tcl | Tcl/Tk license
curl | curl license
unicode-3.0 | Unicode License v3
hpnd | Historical Permission Notice and Disclaimer
beerware | Beerware License
beerware | THE BEER-WARE LICENSE
json | JSON License
wtfpl | WTFPL
unlicense | Unlicense
public-domain | placed in the public domain
public-domain | public domain software
osl-3.0 | OSL-3.0
parity-7.0.0 | Parity Public License
polyform-noncommercial-1.0.0 | PolyForm Noncommercial License
MIT | Permission is hereby granted, free of charge, to any person obtaining a copy
MIT | FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
ISC | Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted
BSD-2-Clause | Redistribution and use in source and binary forms, with or without modification, are permitted
BSD-3-Clause | Neither the name of the copyright holder may be used to endorse or promote products
Apache-2.0 | Licensed under the Apache License, Version 2.0 (the "License")
Apache-2.0 | You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
GPL-2.0 | under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2
GPL-3.0 | under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3
LGPL-2.1 | under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1
AGPL-3.0 | under the terms of the GNU Affero General Public License
MPL-2.0 | This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
EPL-2.0 | made available under the terms of the Eclipse Public License
BSL-1.0 | Distributed under the Boost Software License, Version 1.0.
Unlicense | This is free and unencumbered software released into the public domain.
Zlib | The origin of this software must not be misrepresented
OFL-1.1 | This Font Software is licensed under the SIL Open Font License
CC0-1.0 | has waived all copyright and related or neighboring rights
CC-BY-4.0 | https://creativecommons.org/licenses/by/4.0/
CC-BY-SA-4.0 | https://creativecommons.org/licenses/by-sa/4.0/
MIT | The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
GPL-3.0 | The GNU General Public License is a free, copyleft license for software and other kinds of works.
GPL | you can redistribute it and/or modify it under the terms of the GNU General Public License
LGPL | you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
GPL | You should have received a copy of the GNU General Public License along with this program.
LGPL | You should have received a copy of the GNU Lesser General Public License
AGPL-3.0 | You should have received a copy of the GNU Affero General Public License
Apache-2.0 | distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND
Apache-2.0 | Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
BSD | Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
BSD | Redistributions in binary form must reproduce the above copyright notice
BSD-4-Clause | All advertising materials mentioning features or use of this software must display the following acknowledgement
BSD | Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.
MIT | Use of this source code is governed by an MIT-style license
MPL-2.0 | You can obtain one at http://mozilla.org/MPL/2.0/.
MPL-1.1 | The contents of this file are subject to the Mozilla Public License Version 1.1
CDDL-1.0 | subject to the terms of the Common Development and Distribution License (the "License", CDDL
BSL-1.0 | http://www.boost.org/LICENSE_1_0.txt
Zlib | Altered source versions must be plainly marked as such
CC0-1.0 | https://creativecommons.org/publicdomain/zero/1.0/
CC-BY-3.0 | http://creativecommons.org/licenses/by/3.0/
CC-BY-SA-3.0 | http://creativecommons.org/licenses/by-sa/3.0/
CC-BY-NC-4.0 | https://creativecommons.org/licenses/by-nc/4.0/
CC-BY-ND-4.0 | https://creativecommons.org/licenses/by-nd/4.0/
CC-BY-NC-SA-4.0 | https://creativecommons.org/licenses/by-nc-sa/4.0/
CC-BY-NC-ND-4.0 | https://creativecommons.org/licenses/by-nc-nd/4.0/
GPL-3.0 | https://www.gnu.org/licenses/gpl-3.0.html
GPL-2.0 | https://www.gnu.org/licenses/old-licenses/gpl-2.0.html
LGPL-3.0 | https://www.gnu.org/licenses/lgpl-3.0.html
AGPL-3.0 | https://www.gnu.org/licenses/agpl-3.0.html
Unlicense | For more information, please refer to <https://unlicense.org>
proprietary | All rights reserved.
"""


def plain(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    hits = [(i, v) for k, v in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(k.split())] == k.split()]
    at = [i for i, _ in hits]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({v for _, v in hits}))


def test_phrases_and_detections(documents):
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(documents([*enumerate(TEXTS)]).selectExpr("*", "1 AS words", "2 AS found")).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(text), text
        assert 0 <= r["score"] <= 1
    assert [rows[i]["labels"] for i in (2, 4, 5, 6, 8)] == ["", "cc-by,mit", "apache,apache-2.0", "gpl,gpl-3.0", "mit,proprietary"]
    # The notice covers the license's name inside it.
    assert len(rows[5]["detections"]) == 1 and rows[5]["score"] == 0.95
    assert licenses.scan_licenses(documents([])).count() == 0


def test_there_are_hundreds_of_valid_rules():
    rules = licenses.signature_rules()
    assert len(rules) > 200
    for r in rules:
        re.compile(r["pattern"])


def test_every_rule_finds_its_mention(documents):
    rules = [r for table in (licenses.NAMES, licenses.MENTIONS, licenses.WORDINGS) for r in licenses._rows(table)]
    mentions = [line.split(" | ") for line in MENTIONS.strip().splitlines()]
    assert len(rules) == len(mentions) > 200
    found = {r["doc_id"]: r["labels"].split(",") for r in licenses.scan_licenses(documents([(i, f"See: {t}, please.") for i, (_, t) in enumerate(mentions)])).collect()}
    for i, ((label, keyword, pattern), (own, text)) in enumerate(zip(rules, mentions)):
        words = " ".join(re.findall("[a-z0-9]+", text.lower()))
        match = re.search(f"(?<= )(?:{pattern})(?= )", f" {words} ")
        assert label == own and match and keyword in match[0].split(), (label, pattern, text)
        assert label.lower() in found[i], (label, text, found[i])


def test_long_texts_are_scanned_whole(spark):
    """Mentions across every border of parts, and a text that is nothing but mentions."""
    mention, gap = "licensed under the mit license", "word " * 37
    texts = [(gap + mention + " ") * 150, "mit license and " * 60_000, "x " * 3990 + "gnu general public license v3"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert rows[0]["n_base"] == 150 and (rows[0]["first_word"], rows[0]["last_word"]) == (40, 149 * 42 + 40)
    starts = [s["start"] for s in rows[0]["detections"]]
    assert sorted(starts) == [m.start() + 1 for m in re.finditer(mention, texts[0])]
    assert rows[1]["n_base"] == len(rows[1]["detections"]) == 60_000
    assert rows[2]["labels"] == "gpl,gpl-3.0" and len(rows[2]["detections"]) == 1
    assert max(len(r["pattern"]) for r in licenses.signature_rules()) + 80 < licenses.REACH
