"""Signatures of software and content licenses.

Each line reads ``label ; keyword ; pattern``. A pattern matches whole words of a text whose letters A-Z are lower
case and whose words stand one space apart, so ``2.0`` is ``2 0``. It is only tried where its keyword
occurs. Earlier tables, and earlier lines of a table, go first where detections overlap.
"""

from __future__ import annotations

#: Sentences that only the license itself or its notice has.
TEXTS = r"""
apache-2.0 ; apache ; licensed under the apache license version 2 0
apache-2.0 ; reproduction ; terms and conditions for use reproduction and distribution 1 definitions
apache-1.1 ; apache ; products derived from this software may not be called apache nor may apache appear in their name
apache-1.0 ; apache ; this product includes software developed by the apache group for use in the apache http server project
mit ; permission ; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit ; substantial ; the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 ; permission ; permission is hereby granted free of charge to any person obtaining a copy of this software and to permit persons to whom the software is furnished to do so
x11 ; consortium ; except as contained in this notice the name of the x consortium shall not be used in advertising
isc ; permission ; permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that
0bsd ; permission ; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause ; acknowledgement ; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause ; endorse ; neither the names? of (?:\S+ ){1,15}may be used to endorse or promote products derived from this software
bsd-3-clause-clear ; patent ; no express or implied licenses to any party s patent rights are granted by this license
bsd-2-clause ; redistribution ; redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-1-clause ; redistributions ; redistributions of source code must retain the above copyright notice this condition and the following disclaimer
gpl-3.0 ; propagate ; to propagate a work means to do anything with it that without permission would make you directly or secondarily liable
gpl-3.0-or-later ; gnu ; terms of the gnu general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
gpl-2.0-or-later ; gnu ; terms of the gnu general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
gpl-2.0 ; verbatim ; you may copy and distribute verbatim copies of the program s source code as you receive it in any medium
lgpl-3.0-or-later ; lesser ; terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
lgpl-2.1-or-later ; lesser ; terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or (?:at your option )?any later version
lgpl-2.0-or-later ; library ; terms of the gnu library general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
agpl-3.0-or-later ; affero ; terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
agpl-3.0 ; remotely ; must prominently offer all users interacting with it remotely through a computer network
gfdl-1.3 ; invariant ; under the terms of the gnu free documentation license version 1 3 or any later version
gfdl-1.2 ; invariant ; under the terms of the gnu free documentation license version 1 2 or any later version
mpl-2.0 ; mozilla ; this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 ; mozilla ; the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 ; mozilla ; the contents of this file are subject to the mozilla public license version 1 0
npl-1.1 ; netscape ; the contents of this file are subject to the netscape public license version 1 1
epl-2.0 ; eclipse ; made available under the terms of the eclipse public license (?:v )?2 0
epl-1.0 ; eclipse ; made available under the terms of the eclipse public license v1 0
cddl-1.0 ; distribution ; the contents of this file are subject to the terms of the common development and distribution license
cpl-1.0 ; cpl ; the accompanying program is provided under the terms of this common public license
unlicense ; unencumbered ; this is free and unencumbered software released into the public domain
wtfpl ; wtf ; everyone is permitted to copy and distribute verbatim or modified copies of this license document (?:\S+ ){1,40}0 you just do what the \S+ you want to
zlib ; misrepresented ; the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng ; png ; the png reference library is supplied as is
bsl-1.0 ; derivative ; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
python-2.0 ; psf ; this license agreement is between the python software foundation psf and the individual or organization
openssl ; openssl ; this product includes software developed by the openssl project for use in the openssl toolkit
ssleay ; eric ; this product includes cryptographic software written by eric young
php-3.01 ; php ; this product includes php software freely available from
artistic-2.0 ; artistic ; this license establishes the terms under which a given free software package may be copied modified distributed
artistic-1.0 ; artistic ; the intent of this document is to state the conditions under which a package may be copied
ofl-1.1 ; font ; this font software is licensed under the sil open font license version 1 1
ms-pl ; contributor ; each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution prepare derivative works
curl ; curl ; curl and libcurl are licensed under
postgresql ; california ; in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages
ncsa ; illinois ; neither the names of (?:\S+ ){0,12}university of illinois
icu ; icu ; icu license icu \S+ and later
unicode ; unicode ; copyright (?:c )?(?:\S+ ){0,4}unicode inc all rights reserved
w3c ; w3c ; by obtaining using and or copying this work you the licensee agree that you have read understood and will comply
vim ; vim ; there are no restrictions on distributing unmodified copies of vim
beerware ; beer ; you can buy me a beer in return
json ; evil ; the software shall be used for good not evil
cc0-1.0 ; dedicated ; (?:has|have) (?:waived all copyright|dedicated all copyright) and related (?:or|and) neighbou?ring rights
cc0-1.0 ; affirmer ; affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc-by-4.0 ; creative ; licensed under (?:a|the) creative commons attribution 4 0 international license
cc-by-sa-4.0 ; creative ; licensed under (?:a|the) creative commons attribution share ?alike 4 0 international license
cc-by-nc-4.0 ; creative ; licensed under (?:a|the) creative commons attribution non ?commercial 4 0 international license
cc-by-nd-4.0 ; creative ; licensed under (?:a|the) creative commons attribution no ?deriv(?:ative)?s 4 0 international license
cc-by-nc-sa-4.0 ; creative ; licensed under (?:a|the) creative commons attribution non ?commercial share ?alike 4 0 international license
cc-by-nc-nd-4.0 ; creative ; licensed under (?:a|the) creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0 international license
odbl-1.0 ; database ; made available under the open database license
pddl-1.0 ; dedication ; made available under the public domain dedication and license
busl-1.1 ; change ; effective on the change date or the fourth anniversary of the first publicly available distribution
sspl-1.0 ; service ; if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 ; hosted ; you may not provide the software to third parties as a hosted or managed service
commons-clause ; sell ; the grant of rights under the license will not include and the license does not grant to you the right to sell the software
"""

#: Names with their version, and addresses.
NAMES = r"""
agpl-3.0 ; affero ; (?:gnu )?affero general public license (?:version |v )?v?3(?: 0)?
agpl-3.0 ; agpl ; (?:gnu )?agpl ?(?:version |v )?v?3(?: 0)?
agpl-1.0 ; affero ; affero general public license version 1
lgpl-3.0 ; lesser ; (?:gnu )?lesser general public license (?:version |v )?v?3(?: 0)?
lgpl-3.0 ; lgpl ; (?:gnu )?lgpl ?(?:version |v )?v?3(?: 0)?
lgpl-2.1 ; lesser ; (?:gnu )?lesser general public license (?:version |v )?v?2 1
lgpl-2.1 ; lgpl ; (?:gnu )?lgpl ?(?:version |v )?v?2 1
lgpl-2.0 ; library ; (?:gnu )?library general public license (?:version |v )?v?2(?: 0)?
lgpl-2.0 ; lgpl ; (?:gnu )?lgpl ?(?:version |v )?v?2(?: 0)?
gpl-3.0 ; general ; (?:gnu )?general public license (?:gpl )?(?:version |v )?v?3(?: 0)?
gpl-3.0 ; gpl ; (?:gnu )?gpl ?(?:version |v )?v?3(?: 0)?
gpl-3.0 ; gplv3 ; gplv3
gpl-2.0 ; general ; (?:gnu )?general public license (?:gpl )?(?:version |v )?v?2(?: 0)?
gpl-2.0 ; gpl ; (?:gnu )?gpl ?(?:version |v )?v?2(?: 0)?
gpl-2.0 ; gplv2 ; gplv2
gpl-1.0 ; general ; gnu general public license version 1
gfdl-1.3 ; documentation ; gnu free documentation license (?:version |v )?v?1 3
gfdl-1.2 ; documentation ; gnu free documentation license (?:version |v )?v?1 2
gfdl-1.1 ; documentation ; gnu free documentation license (?:version |v )?v?1 1
apache-2.0 ; apache ; apache (?:software )?(?:license |licence )?(?:version |v )?v?2(?: 0)?
apache-2.0 ; apache ; www apache org licenses license 2 0
apache-1.1 ; apache ; apache (?:software )?(?:license |licence )?(?:version |v )?v?1 1
apache-1.0 ; apache ; apache (?:software )?(?:license |licence )?(?:version |v )?v?1 0
mpl-2.0 ; mpl ; mpl (?:version |v )?v?2 0
mpl-2.0 ; mozilla ; mozilla public licen[cs]e (?:mpl )?(?:version |v )?v?2 0
mpl-1.1 ; mpl ; mpl (?:version |v )?v?1 1
mpl-1.1 ; mozilla ; mozilla public licen[cs]e (?:mpl )?(?:version |v )?v?1 1
mpl-1.0 ; mozilla ; mozilla public licen[cs]e (?:mpl )?(?:version |v )?v?1 0
epl-2.0 ; eclipse ; eclipse public licen[cs]e (?:version |v )?v?2 0
epl-1.0 ; eclipse ; eclipse public licen[cs]e (?:version |v )?v?1 0
epl-2.0 ; epl ; epl (?:v )?2 0
epl-1.0 ; epl ; epl (?:v )?1 0
cddl-1.1 ; cddl ; cddl (?:version |v )?v?1 1
cddl-1.0 ; cddl ; cddl (?:version |v )?v?1 0
eupl-1.2 ; european ; european union public licen[cs]e (?:version |v )?v?(?: )?1 2
eupl-1.1 ; european ; european union public licen[cs]e (?:version |v )?v?(?: )?1 1
eupl-1.2 ; eupl ; eupl (?:v )?v?1 2
cecill-2.1 ; cecill ; cecill (?:version |v )?v?2 1
cecill-2.0 ; cecill ; cecill (?:version |v )?v?2(?: 0)?
cecill-b ; cecill ; cecill b
cecill-c ; cecill ; cecill c
bsd-4-clause ; bsd ; (?:4|four) clause bsd|bsd 4 clause|original bsd license
bsd-3-clause ; bsd ; (?:3|three) clause bsd|bsd 3 clause|(?:new|revised|modified) bsd license
bsd-2-clause ; bsd ; (?:2|two) clause bsd|bsd 2 clause|simplified bsd license|freebsd license
0bsd ; bsd ; zero clause bsd|bsd zero clause
0bsd ; 0bsd ; 0bsd
mit-0 ; mit ; mit no attribution
mit ; mit ; (?:the )?mit licen[cs]e|mit style licen[cs]e|licensed under (?:the )?mit
mit ; expat ; expat licen[cs]e
mit ; opensource ; opensource org licenses mit(?: license)?
isc ; isc ; (?:the )?isc licen[cs]e
zlib ; zlib ; zlib(?: libpng)? licen[cs]e
bsl-1.0 ; boost ; boost software licen[cs]e(?: (?:version |v )?v?1 0)?
python-2.0 ; python ; python software foundation licen[cs]e|psf licen[cs]e agreement
ofl-1.1 ; sil ; sil open font licen[cs]e(?: (?:version |v )?1 1)?
ofl-1.0 ; sil ; sil open font licen[cs]e version 1 0
artistic-2.0 ; artistic ; artistic licen[cs]e (?:version |v )?2(?: 0)?
artistic-1.0 ; artistic ; artistic licen[cs]e (?:version |v )?1(?: 0)?
ms-pl ; microsoft ; microsoft public licen[cs]e
ms-rl ; microsoft ; microsoft reciprocal licen[cs]e
osl-3.0 ; open ; open software licen[cs]e (?:version |v )?3 0
afl-3.0 ; academic ; academic free licen[cs]e (?:version |v )?3 0
afl-2.1 ; academic ; academic free licen[cs]e (?:version |v )?2 1
apsl-2.0 ; apple ; apple public source licen[cs]e (?:version |v )?2 0
ipl-1.0 ; ibm ; ibm public licen[cs]e(?: version 1 0)?
cpl-1.0 ; common ; common public licen[cs]e(?: (?:version |v )?1 0)?
cpal-1.0 ; common ; common public attribution licen[cs]e(?: (?:version |v )?1 0)?
lppl-1.3c ; latex ; latex project public licen[cs]e (?:version |v )?1 3c?
qpl-1.0 ; q ; q public licen[cs]e(?: version 1 0)?
sleepycat ; sleepycat ; sleepycat licen[cs]e
upl-1.0 ; universal ; universal permissive licen[cs]e(?: (?:version |v )?1 0)?
mulan-2.0 ; mulan ; mulan (?:psl|permissive software licen[cs]e) ?v?2
wtfpl ; wtfpl ; wtfpl
unlicense ; unlicense ; (?:the )?unlicense
cc0-1.0 ; cc0 ; cc0(?: 1 0)?(?: universal)?
cc0-1.0 ; publicdomain ; creativecommons org publicdomain zero 1 0
cc-by-nc-nd-4.0 ; nd ; cc by nc nd 4 0|creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 ; nd ; cc by nc nd 3 0|creativecommons org licenses by nc nd 3 0
cc-by-nc-sa-4.0 ; sa ; cc by nc sa 4 0|creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 ; sa ; cc by nc sa 3 0|creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0 ; nc ; cc by nc 4 0|creativecommons org licenses by nc 4 0
cc-by-nc-3.0 ; nc ; cc by nc 3 0|creativecommons org licenses by nc 3 0
cc-by-nd-4.0 ; nd ; cc by nd 4 0|creativecommons org licenses by nd 4 0
cc-by-nd-3.0 ; nd ; cc by nd 3 0|creativecommons org licenses by nd 3 0
cc-by-sa-4.0 ; sa ; cc by sa 4 0|creativecommons org licenses by sa 4 0
cc-by-sa-3.0 ; sa ; cc by sa 3 0|creativecommons org licenses by sa 3 0
cc-by-4.0 ; by ; cc by 4 0|creativecommons org licenses by 4 0
cc-by-3.0 ; by ; cc by 3 0|creativecommons org licenses by 3 0
cc-by-2.0 ; by ; cc by 2 0|creativecommons org licenses by 2 0
cc-by-4.0 ; creative ; creative commons attribution 4 0(?: international)?
cc-by-sa-4.0 ; creative ; creative commons attribution share ?alike 4 0(?: international)?
cc-by-3.0 ; creative ; creative commons attribution 3 0(?: unported)?
cc-by-sa-3.0 ; creative ; creative commons attribution share ?alike 3 0(?: unported)?
odbl-1.0 ; odbl ; odbl(?: (?:version |v )?v?1 0)?
odbl-1.0 ; database ; open (?:data commons open )?database licen[cs]e
odc-by-1.0 ; commons ; open data commons attribution licen[cs]e
pddl-1.0 ; commons ; open data commons public domain dedication
ogl-uk-3.0 ; government ; open government licen[cs]e v?3 0
ogl-uk-2.0 ; government ; open government licen[cs]e v?2 0
etalab-2.0 ; etalab ; licence ouverte(?: open licence)?(?: etalab)?(?: 2 0)?
busl-1.1 ; business ; business source licen[cs]e(?: 1 1)?
sspl-1.0 ; server ; server side public licen[cs]e(?: (?:version |v )?1)?
elastic-2.0 ; elastic ; elastic licen[cs]e (?:v )?2 0
openrail-m ; openrail ; (?:creativeml |bigscience )?openrail(?: m| \S+ m)?
"""

#: Names without a version, and claims of rights.
MENTIONS = r"""
agpl ; affero ; (?:gnu )?affero general public licen[cs]e
agpl ; agpl ; (?:gnu )?agpl
lgpl ; lesser ; (?:gnu )?lesser general public licen[cs]e
lgpl ; library ; gnu library general public licen[cs]e
lgpl ; lgpl ; (?:gnu )?lgpl
gpl ; general ; gnu general public licen[cs]e
gpl ; gpl ; (?:gnu )?gpl
gfdl ; documentation ; gnu free documentation licen[cs]e
gfdl ; gfdl ; gfdl
apache ; apache ; apache (?:software )?licen[cs]e
mpl ; mozilla ; mozilla public licen[cs]e
epl ; eclipse ; eclipse public licen[cs]e
cddl ; distribution ; common development and distribution licen[cs]e
cddl ; cddl ; cddl
bsd ; bsd ; bsd(?: style)? licen[cs]e
artistic ; artistic ; artistic licen[cs]e
eupl ; european ; european union public licen[cs]e
cecill ; cecill ; cecill
osl ; open ; open software licen[cs]e
afl ; academic ; academic free licen[cs]e
lppl ; latex ; latex project public licen[cs]e
cc-by-nc-nd ; nd ; cc by nc nd
cc-by-nc-sa ; sa ; cc by nc sa
cc-by-nc ; nc ; cc by nc
cc-by-nd ; nd ; cc by nd
cc-by-sa ; sa ; cc by sa
cc-by-nc-nd ; creative ; creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa ; creative ; creative commons attribution non ?commercial share ?alike
cc-by-nc ; creative ; creative commons attribution non ?commercial
cc-by-nd ; creative ; creative commons attribution no ?deriv(?:ative)?s
cc-by-sa ; creative ; creative commons attribution share ?alike
cc-by ; creative ; creative commons attribution
creative-commons ; creative ; creative commons(?: licen[cs]e)?
open-government ; government ; open government licen[cs]e
public-domain ; public ; (?:released|dedicated|placed) (?:in|into|to) the public domain|this work is in the public domain
proprietary ; proprietary ; (?:this (?:software|document) is |strictly )?(?:confidential and proprietary|proprietary and confidential)
proprietary ; unauthori ; unauthori[sz]ed (?:copying|reproduction|use|distribution)(?: or distribution)? (?:of this (?:file|software|document|material) )?(?:via any medium )?is (?:strictly )?prohibited
proprietary ; licensed ; licensed not sold
proprietary ; eula ; end user licen[cs]e agreement eula|eula
no-commercial-use ; commercial ; (?:for )?non ?commercial (?:use|purposes) only|not for commercial use
no-reproduction ; reproduced ; no part of this (?:publication|book|work|document) may be reproduced
free-to-use ; free ; free for (?:personal|commercial|academic|research) use
permission-granted ; permission ; (?:used|reprinted|reproduced) (?:with|by) permission
trademark ; trademark ; (?:is a|are) (?:registered )?trademarks? of
copyright ; copyright ; copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)?\d\d)?
copyright ; copyright ; (?:19|20)\d\d copyright
licensed ; licensed ; licensed under(?: the)? (?:\S+ ){1,4}licen[cs]e
licensed ; license ; see (?:the )?(?:license|copying)(?: txt| md)? (?:file )?for (?:details|more information|terms)
"""

#: Words that stand for a license wherever they follow one another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
