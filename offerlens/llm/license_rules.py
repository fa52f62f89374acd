"""Signatures of licenses, one a line: label | kind | keyword | pattern.

Patterns are regular expressions over a text's lower-case words with one space between them, so
`2.0` reads `2 0`. A pattern only runs on texts that hold its keyword as a word. Earlier lines
have priority. A rule for the SPDX tag of every label is added by `rules`.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: How sure a detection of each kind is: a clause of the license itself, a tag, a notice that
#: puts a work under it, a link to it, its name alone.
CONFIDENCE = {"clause": 0.99, "tag": 0.98, "notice": 0.95, "link": 0.9, "name": 0.6}

SIGNATURES = r"""
agpl-3.0 | clause | affero | gnu affero general public license is a free copyleft license
agpl-3.0 | notice | affero | under the terms of the gnu affero general public license( as published by the free software foundation)?( either)?( version 3)?( of the license)?
agpl-3.0 | link | agpl | gnu org licenses agpl( 3 0)?
agpl-3.0 | name | affero | gnu affero general public license( version 3| v3)?
agpl-3.0 | name | agpl | agpl (v ?3|version 3|3)( 0)?
agpl-3.0 | name | agplv3 | agplv3
agpl-1.0 | name | affero | affero general public license (version |v ?)1
lgpl-3.0 | clause | lesser | this version of the gnu lesser general public license incorporates the terms
lgpl-3.0 | notice | lesser | licensed under the (terms of the )?gnu lesser general public license (version |v ?)3
lgpl-2.1 | clause | lesser | this license the lesser general public license applies to some specially designated software packages
lgpl-2.1 | notice | lesser | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2.1 | notice | lesser | licensed under the (terms of the )?gnu lesser general public license (version |v ?)2 1
lgpl-2.0 | notice | library | gnu library general public license as published by the free software foundation
lgpl-2.0 | name | library | gnu library general public license
lgpl-3.0 | link | lgpl | gnu org licenses lgpl 3 0
lgpl-2.1 | link | lgpl | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 | name | lgpl | lgpl (v ?|version )?3( 0)?
lgpl-3.0 | name | lgplv3 | lgplv3
lgpl-2.1 | name | lgpl | lgpl (v ?|version )?2 1
lgpl-2.1 | name | lgplv2 | lgplv2( 1)?
lgpl | name | lesser | gnu lesser general public license
lgpl | name | lgpl | (gnu )?lgpl
gpl-3.0 | clause | gnu | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0 | notice | gnu | licensed under the (terms of the )?gnu general public license (version |v ?)3( 0)?
gpl-3.0 | notice | gnu | gnu general public license as published by the free software foundation either version 3
gpl-2.0 | clause | gnu | the gnu general public license is intended to guarantee your freedom to share and change free software
gpl-2.0 | notice | gnu | licensed under the (terms of the )?gnu general public license (version |v ?)2( 0)?
gpl-2.0 | notice | gnu | gnu general public license as published by the free software foundation either version 2
gpl-1.0 | notice | gnu | gnu general public license as published by the free software foundation either version 1
gpl | clause | merchantability | without even the implied warranty of merchantability or fitness for a particular purpose see the gnu (lesser |affero |library )?general public license
gpl | clause | gnu | you should have received a copy of the gnu general public license
gpl-3.0 | link | gpl | gnu org licenses gpl 3 0
gpl-2.0 | link | gpl | gnu org licenses (old licenses )?gpl 2 0
gpl | link | gpl | gnu org (copyleft|licenses) gpl
gpl-3.0 | name | gnu | gnu general public license (version |v ?)3( 0)?
gpl-2.0 | name | gnu | gnu general public license (version |v ?)2( 0)?
gpl-3.0 | name | gpl | gpl (v ?|version )?3( 0)?
gpl-3.0 | name | gplv3 | gplv3
gpl-2.0 | name | gpl | gpl (v ?|version )?2( 0)?
gpl-2.0 | name | gplv2 | gplv2
gpl | name | gnu | gnu general public license
gpl | name | gpl | (gnu )?gpl( licen[cs]ed?)?
gfdl-1.3 | notice | gnu | terms of the gnu free documentation license version 1 3
gfdl-1.2 | notice | gnu | terms of the gnu free documentation license version 1 2
gfdl | clause | invariant | with no invariant sections no front cover texts and no back cover texts
gfdl | name | gnu | gnu free documentation license
gfdl | name | gfdl | gfdl
classpath-exception | clause | linking | linking this library statically or dynamically with other modules is making a combined work
gcc-exception | name | gcc | gcc runtime library exception
llvm-exception | name | llvm | apache license (version )?2 0 with llvm exceptions?
apache-2 | clause | apache | apache license version 2 0 january 2004
apache-2 | clause | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce
apache-2 | notice | apache | licensed under the apache license version 2( 0)?( the license)?
apache-2 | notice | apache | (released|distributed|available|published|provided) under the (terms of the )?apache (software )?license( version)? 2( 0)?
apache-2 | link | apache | apache org licenses license 2 0( txt| html)?
apache-2 | name | apache | apache (software )?license (version |v ?)?2( 0)?
apache-2 | name | apache | apache 2 0
apache-1.1 | name | apache | apache (software )?license (version |v ?)?1 1
apache-1.0 | name | apache | apache (software )?license (version |v ?)?1 0
apache | name | apache | apache (software )?licensed?
mit | clause | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | clause | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | notice | mit | (licensed|released|distributed|available|published|provided) under (the )?(terms of the )?mit licen[cs]e
mit | link | mit | opensource org licen[cs]es? mit
mit | name | mit | (the )?mit licen[cs]ed?
mit | name | expat | expat licen[cs]e
mit-0 | name | mit | mit no attribution
x11 | name | x11 | x11 licen[cs]e
isc | clause | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | clause | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted( the software is provided as is)
isc | notice | isc | under the (terms of the )?isc licen[cs]e
isc | name | isc | (the )?isc licen[cs]e
0bsd | name | bsd | (zero clause bsd|bsd zero clause|0 clause bsd)( licen[cs]e)?
0bsd | name | 0bsd | 0bsd
bsd-4-clause | clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | clause | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | notice | bsd | under the (terms of the )?(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd) licen[cs]e
bsd-2-clause | notice | bsd | under the (terms of the )?(bsd 2 clause|2 clause bsd|simplified bsd) licen[cs]e
bsd-3-clause | link | bsd | opensource org licen[cs]es? bsd 3 clause
bsd-2-clause | link | bsd | opensource org licen[cs]es? bsd 2 clause
bsd-4-clause | name | bsd | (bsd 4 clause|4 clause bsd|original bsd)( licen[cs]e)?
bsd-3-clause | name | bsd | (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)( licen[cs]e)?
bsd-2-clause | name | bsd | (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)( licen[cs]e)?
bsd | name | bsd | bsd (style )?licen[cs]ed?
mpl-2.0 | notice | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | notice | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 | link | mpl | mozilla org mpl 2 0
mpl-2.0 | name | mozilla | mozilla public license( version| v)? 2( 0)?
mpl-1.1 | name | mozilla | mozilla public license( version| v)? 1 1
mpl | name | mozilla | mozilla public license
mpl-2.0 | name | mpl | mpl (v ?)?2( 0)?
epl-2.0 | notice | eclipse | under the terms of the eclipse public license (version |v ?)?2 0
epl-1.0 | notice | eclipse | under the terms of the eclipse public license (version |v ?)?1 0
epl-2.0 | link | epl | eclipse org legal epl (v20|2 0)
epl-1.0 | link | epl | eclipse org legal epl (v10|1 0)
epl-2.0 | name | eclipse | eclipse public license( version| v)? 2 0
epl | name | eclipse | eclipse public license
edl-1.0 | name | eclipse | eclipse distribution license
cddl-1.1 | name | cddl | cddl( version)? 1 1
cddl-1.0 | name | cddl | cddl( version 1 0| 1 0)?
cddl-1.0 | name | distribution | common development and distribution license
cpl-1.0 | name | common | common public license
cpal-1.0 | name | attribution | common public attribution license
ipl-1.0 | name | ibm | ibm public license
eupl-1.2 | name | union | european union public licen[cs]e (version |v ?)?1 2
eupl-1.1 | name | union | european union public licen[cs]e (version |v ?)?1 1
eupl | name | union | european union public licen[cs]e
eupl | name | eupl | eupl
cecill-b | name | cecill | cecill b
cecill-c | name | cecill | cecill c
cecill | name | cecill | (licence )?cecill
osl-3.0 | notice | open | licensed under the open software license version 3 0
osl | name | osl | osl (v ?)?[123]( [01])?
osl | name | open | open software license
afl-3.0 | name | academic | academic free license( version| v)? 3( 0)?
afl | name | academic | academic free license
artistic-2.0 | name | artistic | artistic license( version)? 2( 0)?
artistic | name | artistic | (the )?(clarified )?artistic license
perl | notice | perl | (free software you can redistribute it and or modify it )?under the same terms as perl itself
psf-2.0 | name | python | python software foundation license( version 2)?
python-2.0 | name | python | python license 2 0
ruby | name | ruby | ruby licen[cs]e
php-3.01 | name | php | php license( version)? 3 01
php | name | php | php licen[cs]e
zlib | clause | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | name | zlib | zlib( libpng)? licen[cs]e
libpng | name | libpng | libpng licen[cs]e
bsl-1.0 | clause | boost | boost software license version 1 0 august 17th 2003
bsl-1.0 | notice | boost | distributed under the boost software license version 1 0
bsl-1.0 | link | boost | boost org license 1 0( txt)?
bsl-1.0 | name | boost | boost software license
busl-1.1 | notice | business | (licensed|use of this software is governed) (under|by) the business source license( 1 1)?
busl-1.1 | name | business | business source license
sspl-1.0 | name | server | server side public license
elastic-2.0 | name | elastic | elastic license( 2 0| v2)?
confluent-community | name | confluent | confluent community license
polyform | name | polyform | polyform (noncommercial|small business|shield|strict|perimeter|free trial) license
commons-clause | name | commons | commons clause( license condition)?
prosperity | name | prosperity | prosperity public license
ms-pl | name | microsoft | microsoft public license
ms-rl | name | microsoft | microsoft reciprocal license
ncsa | name | ncsa | (university of illinois )?ncsa open source license
w3c | name | w3c | w3c software (notice and |and document )?license
ofl-1.1 | clause | reserved | no modified version of the font software may use the reserved font names?
ofl-1.1 | notice | sil | this font software is licensed under the sil open font license( version)? 1 1
ofl-1.1 | name | sil | sil open font license
ofl-1.1 | name | ofl | (sil )?ofl
bitstream-vera | name | bitstream | bitstream vera fonts copyright
openssl | name | openssl | openssl licen[cs]e
ssleay | clause | young | this product includes cryptographic software written by eric young
curl | name | curl | curl licen[cs]e
ijg | clause | jpeg | this software is based in part on the work of the independent jpeg group
icu | name | icu | icu licen[cs]e
unicode | name | unicode | unicode (inc )?licen[cs]e agreement
postgresql | name | postgresql | postgresql licen[cs]e
sleepycat | name | sleepycat | sleepycat licen[cs]e
lppl-1.3 | notice | latex | under the conditions of the latex project public license
lppl | name | latex | latex project public license
lppl | name | lppl | lppl
wtfpl | clause | fuck | do what the fuck you want to public license
wtfpl | name | wtfpl | wtfpl
beerware | clause | beer | you can buy me a beer in return
json | clause | evil | the software shall be used for good not evil
unlicense | clause | unencumbered | this is free and unencumbered software released into the public domain
unlicense | link | unlicense | unlicense org
unlicense | name | unlicense | (the )?unlicense
cc0-1.0 | clause | cc0 | cc0 1 0 universal
cc0-1.0 | link | publicdomain | creativecommons org publicdomain zero 1 0
cc0-1.0 | name | cc0 | (creative commons )?cc0
cc-pdm-1.0 | link | publicdomain | creativecommons org publicdomain mark 1 0
cc-by-nc-nd | notice | noderivatives | creative commons attribution non ?commercial noderivatives
cc-by-nc-nd | link | nd | creativecommons org licenses by nc nd
cc-by-nc-nd | name | nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | notice | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc-sa | link | sa | creativecommons org licenses by nc sa
cc-by-nc-sa | name | sa | cc by nc sa( [1-4] [05])?
cc-by-nc | notice | creative | creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc | link | nc | creativecommons org licenses by nc
cc-by-nc | notice | nc | licensed under (a )?cc by nc( [1-4] [05])?
cc-by-nc | name | nc | cc by nc( [1-4] [05])?
cc-by-nd | link | nd | creativecommons org licenses by nd
cc-by-nd | name | nd | cc by nd( [1-4] [05])?
cc-by-sa | notice | creative | creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-sa | link | sa | creativecommons org licenses by sa
cc-by-sa | name | sa | cc by sa( [1-4] [05])?
cc-by | notice | creative | creative commons attribution( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by | link | creativecommons | creativecommons org licenses by
cc-by | name | cc | cc by( [1-4] [05])?
creative-commons | name | creative | creative commons licen[cs]e
odbl-1.0 | name | database | open (data commons open )?database license
odc-by-1.0 | name | commons | open data commons attribution license
pddl-1.0 | name | pddl | (public domain dedication and license )?pddl
ogl-uk | name | government | open government licen[cs]e( v?[123]( 0)?)?
cdla-permissive | name | community | community data license agreement permissive
cdla-sharing | name | community | community data license agreement sharing
openrail | name | openrail | (creativeml |bigscience )?openrail( m)?( license)?
public-domain | notice | domain | (released|placed|dedicated|is) (in|into|to) the public domain
"""


class Rule(NamedTuple):
    """One signature; `order` is its place among all rules, the first one winning."""

    order: int
    label: str
    kind: str
    keyword: bytes
    pattern: re.Pattern[bytes]


def rules(signatures: str = SIGNATURES) -> list[Rule]:
    """All rules in order: an SPDX tag for every label, then the signatures."""
    lines = [[part.strip() for part in line.split("|", 3)] for line in signatures.strip().splitlines()]
    labels = dict.fromkeys(line[0] for line in lines)
    # the longest label first, so that a tag's version isn't left over
    tags = [[label, "tag", "spdx", "spdx license identifier " + re.sub("[-.]", " ", label)]
            for label in sorted(labels, key=lambda label: (-len(label), label))]
    return [Rule(order, label, kind, keyword.encode(), re.compile(f" (?:{pattern})(?= )".encode()))
            for order, (label, kind, keyword, pattern) in enumerate(tags + lines)]
