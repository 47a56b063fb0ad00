"""Signature rules for detecting license notices, ordered from strongest to weakest evidence.

Patterns run on text normalized to lowercase words separated by single spaces, so ``Apache-2.0`` becomes ``apache 2 0``.
They match whole words only. Each line of a rule table holds a label, keywords (every match must contain at least one)
and a pattern, in which uppercase names expand to the macros below.
"""

import re
from dataclasses import dataclass

TOP_PRIORITY = 100

_PATTERN_MACROS = {
    "LIC": "licen[cs]e",
    "VER": "(?:version |ver |v |v)?",
    "DOT0": "(?: 0)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "GPL": "general public licen[cs]e",
    "FSF": "as published by the free software foundation",
    "CC": "creative commons",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
    "YEAR": "(?:19|20)[0-9][0-9]",
}


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[
        str, ...
    ]  # single-word prefilter; the pattern runs only on texts containing one of them
    pattern: str
    priority: int  # up to TOP_PRIORITY
    pinned: bool = False  # report the label even if the match is suppressed


def _parse_rules(priority: int, rule_table: str, pinned: bool = False) -> list[Rule]:
    def expand_macros(pattern: str) -> str:
        return re.sub("[A-Z]+0?", lambda match: _PATTERN_MACROS[match[0]], pattern)

    rows = (line.split(maxsplit=2) for line in rule_table.strip().splitlines())
    return [
        Rule(
            label, tuple(keywords.split(",")), expand_macros(pattern), priority, pinned
        )
        for label, keywords, pattern in rows
    ]


# Sentences from the license texts and their standard headers.
_LICENSE_TEXT_RULES = """
0bsd          fee           distribute this software for any purpose with or without fee is hereby granted the software
agpl-3        affero        affero GPL FSF (?:either )?version 3
agpl-3        remote        remote network interaction use with the gnu GPL
apache-1.1    apache        this product includes software developed by the apache software foundation
apache-2      apache        apache LIC version 2 0 the LIC you may not use this file except in compliance
apache-2      apache        apache LIC version 2 0 january 2004
apache-2      asf           licensed to the apache software foundation asf under one or more contributor LIC agreements
artistic-1    package       the intent of this document is to state the conditions under which a package may be copied
artistic-2    establishes   this LIC establishes the terms under which a given free software package may be copied
beerware      beer          you think this stuff is worth it you can buy (?:me|us) a beer in return
bsd           binary        redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  endorse       neither the name of GAPnor the names of (?:its|their) contributors may be used to endorse
bsd-4-clause  advertising   all advertising materials mentioning features or use of this software must display
bsd-3-clear   patent        no express or implied licenses to any party s patent rights are granted by this LIC
bsl-1         organization  permission is hereby granted free of charge to any person or organization obtaining a copy
busl-1.1      anniversary   effective on the change date or the fourth anniversary of the first publicly available
cc0           waived        has waived all copyright and related or neighbou?ring rights
cc0           dedicated     dedicated all copyright and related and neighbou?ring rights to this software
cddl          distribution  subject to the terms of the common development and distribution LIC the LIC
commons-clause sell         the LIC does not grant to you the right to sell the software
elastic-2     hosted        you may not provide the software to third parties as a hosted or managed service
epl-1         eclipse       made available under the terms of the eclipse public LIC VER1 0 which accompanies
epl-2         eclipse       made available under the terms of the eclipse public LIC VER2 0 which is available
fsfap         royalty       with or without modification are permitted in any medium without royalty
fsful         unlimited     the free software foundation gives unlimited permission to copy
gfdl          invariant     with no invariant sections no front cover texts and no back cover texts
gpl-1         foundation    gnu GPL FSF (?:either )?version 1
gpl-2         foundation    gnu GPL FSF (?:either )?version 2
gpl-2         june          gnu GPL version 2 june 1991
gpl-3         foundation    gnu GPL FSF (?:either )?version 3
gpl-3         june          gnu GPL version 3 29 june 2007
hpnd          fee           this software and its documentation for any purpose and without fee is hereby granted
isc           fee           distribute this software for any purpose with or without fee is hereby granted provided
json          evil          the software shall be used for good not evil
lgpl-2        library       library GPL FSF (?:either )?version 2
lgpl-2.1      lesser        lesser GPL FSF (?:either )?version 2 1
lgpl-3        lesser        lesser GPL FSF (?:either )?version 3
mit           hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
mit           substantial   this permission notice shall be included in all copies or substantial portions
mpl-1.1       mozilla       the contents of this file are subject to the mozilla public LIC version 1 1
mpl-2         mozilla       this source code form is subject to the terms of the mozilla public LIC VER2 0
mpl-2         mpl           if a copy of the mpl was not distributed with this file
ncsa          restriction   to deal with the software without restriction
ofl-1.1       font          this font software is licensed under the sil open font LIC version 1 1
openssl       openssl       this product includes software developed by the openssl project
php-3         php           this product includes php software freely available from
postgresql    agreement     for any purpose without fee and without a written agreement is hereby granted
proprietary   unauthorized  unauthorized copying of this file via any medium is strictly prohibited
psf-2         psf           this LIC agreement is between the python software foundation psf
sspl-1        functionality if you make the functionality of the program or a modified version available to third
unicode       unicode       obtaining a copy of the unicode data files and any associated documentation
unlicense     unencumbered  this is free and unencumbered software released into the public domain
w3c           obtaining     by obtaining (?:using )?and or copying this work you the licensee agree
x11           consortium    the name of the x consortium shall not be used in advertising
zlib          origin        the origin of this software must not be misrepresented
"""

# URLs where licenses are published.
_URL_RULES = """
agpl-3        agpl            gnu org licenses agpl(?: 3DOT0)?
apache-2      apache          apache org licenses license 2 0
apache-2      opensource      opensource org licenses? apache 2 0
artistic-2    perlfoundation  perlfoundation org artistic license 2 ?0
bsd-2-clause  opensource      opensource org licenses? bsd 2 clause
bsd-3-clause  opensource      opensource org licenses? bsd 3 clause
bsl-1         boost           boost org license 1 0
cc-by         creativecommons creativecommons org licenses by [1-4] [05]
cc-by-nc      creativecommons creativecommons org licenses by nc
cc-by-nc-nd   creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa   creativecommons creativecommons org licenses by nc sa
cc-by-nd      creativecommons creativecommons org licenses by nd
cc-by-sa      creativecommons creativecommons org licenses by sa
cc-pdm        creativecommons creativecommons org publicdomain mark
cc0           creativecommons creativecommons org publicdomain zero
epl-1         eclipse         eclipse org legal epl v10
epl-2         eclipse         eclipse org legal epl (?:2 0|v20)
gfdl          fdl             gnu org (?:licenses|copyleft) fdl
gpl-2         gpl             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3         gpl             gnu org licenses gpl 3 0
isc           opensource      opensource org licenses? isc
lgpl-2.1      lgpl            gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3        lgpl            gnu org licenses lgpl 3 0
lppl          lppl            latex project org lppl
mit           opensource      opensource org licenses? mit
mpl-2         mozilla         mozilla org (?:en us )?mpl 2 0
odbl          opendatacommons opendatacommons org licenses odbl
odc-by        opendatacommons opendatacommons org licenses by
ofl-1.1       ofl             scripts sil org ofl
ogl-uk        nationalarchives nationalarchives gov uk doc open government licence
pddl          opendatacommons opendatacommons org licenses pddl
unlicense     unlicense       unlicense org
wtfpl         wtfpl           wtfpl net
"""

# Names and identifiers of specific licenses.
_NAME_RULES = """
0bsd          0bsd,zero     0bsd|zero clause bsd|bsd zero clause
afl-2.1       academic,afl  (?:academic free LIC|afl) VER2 1
afl-3         academic,afl  (?:academic free LIC|afl) VER3 0
agpl-1        affero,agpl   (?:affero GPL|agpl) VER1DOT0
agpl-3        affero        (?:gnu )?affero (?:GPL|gpl) VER3DOT0
agpl-3        agpl,agplv3   (?:gnu )?agpl(?: VER3DOT0|v3)
apache-1      apache        apache (?:software )?(?:LIC )?VER1 0
apache-1.1    apache        apache (?:software )?(?:LIC )?VER1 1
apache-2      apache        apache (?:software |public )?LIC VER2DOT0
apache-2      apache        (?:identifier|LIC|under|under the) apache VER2DOT0|apache VER2DOT0 licen[cs]ed?
apache-2      lizenz        apache lizenz VER2DOT0
apsl-2        apple,apsl    (?:apple public source LIC|apsl) VER2DOT0
artistic-1    artistic      artistic (?:LIC )?VER1 0
artistic-2    artistic      artistic (?:LIC )?VER2 0
blueoak-1     oak,blueoak   blue oak model LIC|blueoak 1 0 0
bsd-1-clause  bsd           bsd (?:1|one) clause
bsd-2-clause  bsd           bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause  bsd,freebsd   (?:simplified bsd|freebsd) LIC
bsd-2-patent  bsd           bsd 2 clause (?:plus )?patent
bsd-3-clause  bsd           bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause  bsd           (?:new|modified|revised) bsd LIC
bsd-3-clear   bsd           bsd 3 clause clear|clear bsd LIC
bsd-4-clause  bsd           bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LIC
bsl-1         boost,bsl     boost software LIC(?: VER1DOT0)?|bsl 1 0
busl-1.1      business,busl business source LIC(?: VER1 1)?|busl 1 1
cal-1         autonomy      cryptographic autonomy LIC
cc-by         cc            cc by [1-4] [05]
cc-by         commons       CC (?:LIC )?(?:attribution|namensnennung|paternité|atribución|reconocimiento)
cc-by-nc      attribution   (?:CC (?:LIC )?)?attribution NC
cc-by-nc      kommerziell   (?:CC )?namensnennung nicht kommerziell
cc-by-nc      commerciale   (?:CC )?attribution pas d(?: |’)utilisation commerciale
cc-by-nc      nocomercial   (?:CC )?(?:atribución|reconocimiento) nocomercial
cc-by-nc-nd   cc            cc by (?:nc nd|nd nc)
cc-by-nc-nd   attribution   (?:CC (?:LIC )?)?attribution (?:NC ND|ND NC)
cc-by-nc-sa   cc            cc by nc sa
cc-by-nc-sa   attribution   (?:CC (?:LIC )?)?attribution NC SA
cc-by-nd      cc            cc by nd
cc-by-nd      attribution   (?:CC (?:LIC )?)?attribution ND
cc-by-nd      namensnennung (?:CC )?namensnennung keine bearbeitung(?:en)?
cc-by-sa      cc            cc by sa
cc-by-sa      attribution   (?:CC (?:LIC )?)?attribution SA
cc-by-sa      weitergabe    (?:CC )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa      partage       (?:CC )?attribution partage dans les mêmes conditions
cc-by-sa      compartirigual (?:CC )?(?:atribución|reconocimiento) compartirigual
cc-pdm        mark          public domain mark
cc0           cc0,zero      cc0(?: 1 0)?(?: universal)?|(?:CC|cc) zero
cddl-1        cddl,common   (?:common development and distribution LIC|cddl) VER1 0
cddl-1.1      cddl,common   (?:common development and distribution LIC|cddl) VER1 1
cdla-permissive permissive  (?:community data LIC agreement|cdla) permissive
cdla-sharing  sharing       (?:community data LIC agreement|cdla) sharing
cecill-2      cecill        cecill (?:LIC )?VER2(?: [01])?
cecill-b      cecill        cecill b
cecill-c      cecill        cecill c
cern-ohl      cern          cern (?:ohl|open hardware LIC)
cpal-1        cpal,common   common public attribution LIC|cpal 1 0
cpl-1         cpl,common    common public LIC|cpl 1 0
ecl-2         ecl,community (?:educational community LIC|ecl) VER2 0
edl-1         eclipse       eclipse distribution LIC
efl-2         eiffel        eiffel forum LIC
elastic-2     elastic       elastic LIC VER2DOT0
epl-1         eclipse,epl   (?:eclipse public LIC|epl) VER1 0
epl-2         eclipse,epl   (?:eclipse public LIC|epl) VER2 0
etalab-2      etalab,ouverte etalab 2 0|licence ouverte VER2 0
eupl-1.1      eupl,european (?:european union public LIC|eupl) VER1 1
eupl-1.2      eupl,european (?:european union public LIC|eupl) VER1 2
fsl-1.1       functional    functional source LIC
gfdl-1.1      gfdl,gnu      (?:gnu free documentation LIC|gfdl) VER1 1
gfdl-1.2      gfdl,gnu      (?:gnu free documentation LIC|gfdl) VER1 2
gfdl-1.3      gfdl,gnu      (?:gnu free documentation LIC|gfdl) VER1 3
gpl-1         gpl,general   (?:gnu )?(?:GPL|gpl) VER1DOT0
gpl-2         gpl,general   (?:gnu )?(?:GPL|gpl) VER2DOT0
gpl-2         gplv2,gpl2    (?:gnu )?gplv?2
gpl-2         gnu           version 2 of the gnu (?:GPL|gpl)
gpl-2-classpath classpath   (?:gnu )?gpl ?VER2DOT0 (?:only )?with (?:the )?classpath exception
gpl-3         gpl,general   (?:gnu )?(?:GPL|gpl) VER3DOT0
gpl-3         gplv3,gpl3    (?:gnu )?gplv?3
gpl-3         gnu           version 3 of the gnu (?:GPL|gpl)
hippocratic   hippocratic   hippocratic LIC
ipl-1         ibm           ibm public LIC
isc           isc           isc LIC|(?:identifier|LIC) isc
lgpl-2        lgpl,library  (?:gnu )?(?:library GPL|lgpl) VER2DOT0
lgpl-2.1      lgpl,lesser   (?:gnu )?(?:lesser (?:GPL|gpl)|lgpl) VER2 1
lgpl-2.1      lgplv2        lgplv2 1
lgpl-3        lgpl,lesser   (?:gnu )?(?:lesser (?:GPL|gpl)|lgpl) VER3DOT0
lgpl-3        lgplv3,lgpl3  lgplv?3
lpl-1         lucent        lucent public LIC
lppl          latex,lppl    latex project public LIC|lppl 1 3[a-c]?
miros         miros         miros LIC
mit           mit,expat     (?:mit|expat) (?:licen[cs]ed?|lizenz)
mit           mit           (?:identifier|licen[cs]ed under|LIC|licencia) mit
mit-0         mit           (?:identifier |LIC )mit 0|mit 0 LIC|mit no attribution
mpl-1         mozilla,mpl   (?:mozilla public LIC|mpl) VER1 0
mpl-1.1       mozilla,mpl   (?:mozilla public LIC|mpl) VER1 1
mpl-2         mozilla,mpl   mozilla public LIC VER2DOT0|mpl VER2 0
ms-pl         microsoft     microsoft public LIC
ms-rl         microsoft     microsoft reciprocal LIC
mulanpsl-2    mulan,mulanpsl mulan (?:psl|permissive software LIC) VER2|mulanpsl 2 0
nasa-1.3      nasa          nasa open source agreement
ncsa          ncsa          ncsa (?:open source )?LIC
npl           netscape      netscape public LIC
odbl          odbl,database open database LIC|odbl
odc-by        commons,odc   open data commons attribution LIC|odc by
ofl-1.1       font,ofl      (?:sil )?open font LIC|ofl 1 1
ogl-canada    canada        open government LIC canada
ogl-uk        government    open government LIC VER[1-3] 0
oldap-2.8     openldap      openldap public LIC
openrail      openrail,rail (?:creativeml |bigscience )?open ?rail m
openssl       openssl       openssl LIC
osl-2.1       osl,software  (?:open software LIC|osl) VER2 1
osl-3         osl,software  (?:open software LIC|osl) VER3 0
pddl          dedication    public domain dedication (?:and )?LIC
php-3         php           php LIC(?: VER3(?: 01?)?)?
polyform-nc   polyform      polyform NC
polyform-shield polyform    polyform shield
polyform-small polyform     polyform small business
postgresql    postgresql    postgresql LIC
psf-2         python,psf    (?:python software foundation|psf) LIC
qpl-1         qpl,q         q public LIC|qpl 1 0
rpl-1.5       reciprocal    reciprocal public LIC
ruby          ruby          ruby (?:s )?LIC
sleepycat     sleepycat     sleepycat (?:public )?LIC
spl-1         sun           sun public LIC
sspl-1        sspl,server   server side public LIC|sspl VER1DOT0
unicode       unicode       unicode (?:LIC|dfs 201[56])
unlicense     unlicense     (?:the|identifier) unlicense
upl-1         permissive,upl universal permissive LIC|upl 1 0
vim           vim           vim LIC
w3c           w3c           w3c (?:software |document |software and document )(?:notice and )?LIC
wtfpl         wtfpl         wtfpl
x11           x11           x11 LIC
zlib          zlib          zlib (?:libpng )?LIC
zpl-2         zope,zpl      zope public LIC|zpl 2 [01]
"""

# The most common short notices. Their labels are always reported, regardless of surrounding matches.
_PINNED_RULES = """
mit           mit           under the mit license
apache-2      apache        apache license version 2
cc-by-nc      nc            cc by nc
"""

# License families with no version specified.
_FAMILY_RULES = """
afl           academic      academic free LIC
agpl          affero,agpl   (?:gnu )?affero (?:GPL|gpl)|agpl
apache        apache        apache (?:software )?LIC
apsl          apple         apple public source LIC
artistic      artistic,perl (?:the|perl) artistic LIC|same terms as perl itself
bsd           bsd           bsd (?:style |like )?licen[cs]ed?
cc            commons       CC (?:licen[cs]ed?|lizenz)|(?:LIC|licencia) CC
cc-by         cc            (?:under|LIC) cc by|cc by LIC
cddl          cddl,common   common development and distribution LIC|cddl
cecill        cecill        cecill
epl           eclipse       eclipse public LIC
eupl          eupl,european european union public LIC|eupl
gfdl          gfdl,gnu      gnu free documentation LIC|gnu fdl|gfdl
gpl           gpl,general   (?:gnu )?GPL|gnu gpl|gpl licen[cs]ed?|under (?:the )?gpl
gpl           générale      licence publique générale(?: gnu)?
gpl           pública       licencia pública general(?: de gnu)?
lgpl          lgpl,general  (?:gnu )?(?:lesser|library) GPL|lgpl
mpl           mozilla       mozilla public LIC
osl           software      open software LIC
"""

# Rights statements that do not name a license.
_STATEMENT_RULES = """
all-rights-reserved reserved    all rights (?:are )?reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved réservés    tous droits réservés
all-rights-reserved reservados  todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati   tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
all-rights-reserved reproduced  no part of this GAPmay be reproduced
eula           agreement        end user LIC agreement
no-ai-training train,training   (?:may|must|shall) not be used (?:to train|for training) GAP(?:models?|ai)
no-ai-training mining           text and data mining (?:rights )?(?:are |is )?(?:reserved|prohibited)
no-redistribution redistributed (?:may|must|shall) not be GAPredistributed
non-commercial only             for (?:personal (?:and |or )?)?NC (?:use|purposes) only
proprietary    proprietary      proprietary and confidential|confidential and proprietary
public-domain  domain           (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain  gemeinfrei       (?:ist|sind) gemeinfrei
research-only  only             for (?:academic |educational )?research (?:use|purposes) only
some-rights-reserved reserved   some rights reserved
"""

_NOTICE_RULES = """
copyright     copyright     copyright (?:c |© ?)?YEAR
copyright     ©             © YEAR
"""

RULES = (
    *_parse_rules(TOP_PRIORITY, _LICENSE_TEXT_RULES),
    *_parse_rules(95, _URL_RULES),
    *_parse_rules(90, _PINNED_RULES, pinned=True),
    *_parse_rules(90, _NAME_RULES),
    *_parse_rules(70, _FAMILY_RULES),
    *_parse_rules(50, _STATEMENT_RULES),
    *_parse_rules(30, _NOTICE_RULES),
)
