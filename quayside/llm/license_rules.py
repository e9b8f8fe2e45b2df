"""License signatures, defined as patterns over lower-cased, tokenized text.

A signature is a sequence of terms. Each term is a regular expression matching one word, or several
words joined by ``_``. A term of the form ``(...)?`` is optional, and ``...`` skips up to eight
words. Punctuation is a separator, so ``2.0`` becomes ``2 0`` and URLs are split into words too.
Literal terms are the rule's keywords: a text must contain all of them to match.
"""

from __future__ import annotations

from dataclasses import dataclass

# Rule priorities, lowest first. HINT indicates unspecified license terms, FAMILY a license without
# a version, and DENIAL a statement that a license does not apply.
HINT, FAMILY, SPECIFIC, DENIAL = range(4)


@dataclass(frozen=True)
class Rule:
    """A detection rule for the license ``label``. A rule without a label only suppresses others."""

    label: str | None
    signature: str
    priority: int = SPECIFIC
    confidence: float = 0.9

    @property
    def keywords(self) -> list[str]:
        """The literal words required for a match, longest first."""
        literals = {term for term in self.signature.split() if term.isalnum()}
        return sorted(literals, key=lambda word: (-len(word), word))

    @property
    def pattern(self) -> str:
        """The signature as a regular expression. Expects a space before and after every word."""
        return "".join(map(_term_pattern, self.signature.split())) + "(?= )"


def _term_pattern(term: str) -> str:
    if term == "...":
        return "(?: [^ ]++){0,8}?"
    words = term.replace("_", " ")
    is_optional = term.startswith("(") and term.endswith(")?") and term.count("(") == 1
    return f"(?: {words[:-1]})?" if is_optional else f" (?:{words})"


def _parse_rules(priority: int, confidence: float, table: str) -> list[Rule]:
    rows = (line.split(None, 1) for line in table.strip().splitlines())
    return [
        Rule(None if label == "-" else label, signature, priority, confidence)
        for label, signature in rows
    ]


_NEGATION_SIGNATURES = """
- (not|never|no_longer) (licen[sc]ed|released|distributed|available) under (the|an?)? [^_]+
- (not|never) (in|into) the public domain
- incompatible with (the)? (gnu)? (gpl|lgpl|agpl)(v[23])?
"""

# Phrases from published license texts and standard notices.
_LICENSE_TEXT_SIGNATURES = """
mit           permission is hereby granted free of charge to any person obtaining a copy
mit           this permission notice shall be included in all copies or substantial portions
bsl-1         permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1       permission is hereby granted free of charge ... a copy of the font software
unicode       permission is hereby granted free of charge ... a copy of (the)? unicode data files
ncsa          to deal with the software without restriction
isc           distribute this software for any purpose with or without fee is hereby granted
hpnd          its documentation for any purpose and without fee is hereby granted
postgresql    without fee and without a written agreement is hereby granted
bsd-3-clause  neither the name of ... nor the names of (its|the) contributors may be used to endorse
bsd-4-clause  all advertising materials mentioning features or use of this software
zlib          the origin of this software must not be misrepresented
zlib          altered source versions must be plainly marked as such
apache-2      licensed to the apache software foundation (asf)? under one or more contributor
apache-1.1    this product includes software developed by the apache software foundation
gpl-2         gnu general public licen[sc]e as published by ... version 2
gpl-3         gnu general public licen[sc]e as published by ... version 3
lgpl-2        gnu library general public licen[sc]e as published by ... version 2
lgpl-2.1      gnu lesser general public licen[sc]e as published by ... version 2 1
lgpl-3        gnu lesser general public licen[sc]e as published by ... version 3
agpl-3        gnu affero general public licen[sc]e as published by ... version 3
gfdl          with no invariant sections no front cover texts and no back cover texts
mpl-2         this source code form is subject to the terms of the mozilla public licen[sc]e
mpl-2         if a copy of the mpl was not distributed with this file
unlicense     free and unencumbered software released into the public domain
cc0           waived all copyright and related or neighbou?ring rights
beerware      you can buy me a beer in return
json          the software shall be used for good not evil
fsfap         are permitted in any medium without royalty provided the copyright notice
sqlite        the author disclaims copyright to this source code
commons-clause the licen[sc]e does not grant to you the right to sell the software
us-government work of the (united_states|u_s|us) (federal)? government
proprietary   unauthori[sz]ed (copying|reproduction|distribution) ... is (strictly)? prohibited
proprietary   no part of this [^_]+ may be (reproduced|copied|transmitted)
proprietary   may not be published broadcast rewritten or redistributed
no-ai-training (may|must|shall) not be used (to_train|for_training) ... (ai|models?)
no-ai-training text and data mining ... (reserved|prohibited)
"""

_LICENSE_NAME_SIGNATURES = """
mit           under the mit license
mit           mit licen[sc]e[ds]?
mit           (licen[sc]es?|licencia|lizenz|identifier) mit
mit           (licen[sc]ed|released|distributed) under (the)? mit
mit           expat licen[sc]e
mit-0         (licen[sc]es?|identifier|under|under_the) mit 0
mit-0         mit no attribution
x11           x11 licen[sc]e
apache-2      apache license version 2
apache-2      apache (software)? (licen[sc]e|lizenz)? (version|v)? v?2 (0)?
apache-2      apache org licenses license 2 0
apache-1.1    apache (software)? (licen[sc]e)? (version|v)? v?1 1
gpl-1         (gnu)? general public licen[sc]e (version|v)? v?1
gpl-2         (gnu)? general public licen[sc]e (gpl)? (version|v)? v?2
gpl-2         gpl (version|v)? v?2 (0)?
gpl-2         gplv2
gpl-2         gpl2
gpl-3         (gnu)? general public licen[sc]e (gpl)? (version|v)? v?3
gpl-3         gpl (version|v)? v?3 (0)?
gpl-3         gplv3
gpl-3         gpl3
lgpl-2        (gnu)? library general public licen[sc]e (version|v)? v?2
lgpl-2        lgpl (version|v)? v?2 (0)?
lgpl-2        lgplv2
lgpl-2.1      (gnu)? lesser general public licen[sc]e (lgpl)? (version|v)? v?2 1
lgpl-2.1      lgpl (version|v)? v?2 1
lgpl-2.1      lgplv2 1
lgpl-3        (gnu)? lesser general public licen[sc]e (lgpl)? (version|v)? v?3
lgpl-3        lgpl (version|v)? v?3 (0)?
lgpl-3        lgplv3
agpl-3        (gnu)? affero general public licen[sc]e (agpl)? (version|v)? v?3
agpl-3        agpl (version|v)? v?3 (0)?
agpl-3        agplv3
gfdl-1.2      gnu free documentation licen[sc]e (version|v)? v?1 2
gfdl-1.2      gfdl v?1 2
gfdl-1.3      gnu free documentation licen[sc]e (version|v)? v?1 3
gfdl-1.3      gfdl v?1 3
0bsd          0bsd
0bsd          (bsd)? zero clause (bsd)? licen[sc]e
bsd-2-clause  bsd (2|two) clause
bsd-2-clause  (2|two) clause bsd
bsd-2-clause  simplified bsd licen[sc]e
bsd-2-clause  freebsd licen[sc]e
bsd-3-clause  bsd (3|three) clause
bsd-3-clause  (3|three) clause bsd
bsd-3-clause  (new|modified|revised) bsd licen[sc]e
bsd-4-clause  bsd (4|four) clause
bsd-4-clause  (original|old|4_clause) bsd licen[sc]e
isc           isc licen[sc]e
isc           (licen[sc]es?|identifier) isc
mpl-1.1       mozilla public licen[sc]e (version|v)? v?1 1
mpl-1.1       mpl v?1 1
mpl-2         mozilla public licen[sc]e (version|v)? v?2
mpl-2         mpl v?2 (0)?
epl-1         eclipse public licen[sc]e (version|v)? v?1
epl-1         epl (v?1_0|v10)
epl-2         eclipse public licen[sc]e (version|v)? v?2
epl-2         epl (v?2_0|v20)
edl-1         eclipse distribution licen[sc]e
cpl-1         common public licen[sc]e
ipl-1         ibm public licen[sc]e
cddl          common development and distribution licen[sc]e
cddl          cddl (version|v)? v?1 [01]
cpal-1        common public attribution licen[sc]e
eupl          european union public licen[sc]e
eupl          eupl (version|v)? v?1 [012]
cecill        cecill (v?[12]|licen[sc]e)
cecill-b      cecill b
cecill-c      cecill c
artistic-1    artistic (licen[sc]e)? (version|v)? v?1 0
artistic-2    artistic (licen[sc]e)? (version|v)? v?2 0
perl          under the same terms as perl itself
bsl-1         boost software licen[sc]e
bsl-1         boost org license 1 0
bsl-1         bsl 1 0
busl-1.1      business source licen[sc]e
busl-1.1      busl 1 1
sspl-1        server side public licen[sc]e
sspl-1        sspl v?1
elastic-2     elastic licen[sc]e (version|v)? v?2
fsl           functional source licen[sc]e
polyform      polyform (noncommercial|shield|strict|perimeter|small_business|free_trial)
commons-clause commons clause
afl           academic free licen[sc]e
osl           open software licen[sc]e
ecl           educational community licen[sc]e
upl-1         universal permissive licen[sc]e
ms-pl         microsoft public licen[sc]e
ms-pl         (licen[sc]es?|identifier) ms pl
ms-rl         microsoft reciprocal licen[sc]e
apsl          apple public source licen[sc]e
npl           netscape public licen[sc]e
spl-1         sun public licen[sc]e
qpl-1         q public licen[sc]e
lpl           lucent public licen[sc]e
rpl           reciprocal public licen[sc]e
nasa-1.3      nasa open source agreement
ncsa          ncsa open source licen[sc]e
psf-2         python software foundation licen[sc]e
psf-2         psf (2_0|licen[sc]e)
php           php licen[sc]e
ruby          ruby licen[sc]e
zpl           zope public licen[sc]e
vim           vim licen[sc]e
openssl       openssl licen[sc]e
openldap      openldap public licen[sc]e
postgresql    postgresql licen[sc]e
sleepycat     sleepycat licen[sc]e
zlib          zlib (libpng)? licen[sc]e
zlib          (licen[sc]es?|identifier) zlib
libpng        libpng licen[sc]e
curl          curl licen[sc]e
icu           icu licen[sc]e
unicode       unicode (inc)? licen[sc]e
w3c           w3c (software|document) ... licen[sc]e
ftl           freetype (project)? licen[sc]e
lppl          latex project public licen[sc]e
lppl          lppl v?1 [0-3][a-c]?
ofl-1.1       (sil)? open font licen[sc]e
ofl-1.1       ofl 1 1
mulanpsl-2    mulan (psl|permissive_software_licen[sc]e)
blueoak-1     blue oak model licen[sc]e
hippocratic   hippocratic licen[sc]e
unlicense     unlicense
wtfpl         wtfpl
beerware      beerware
beerware      beer ware licen[sc]e
cc0           cc0
cc0           creative commons (zero|public_domain_dedication)
cc0           creativecommons org publicdomain zero
cc-by         cc by ([1-4]_[05]|licen[sc]e)
cc-by         under (an?|the)? cc by
cc-by         creative commons attribution
cc-by         creative commons (namensnennung|atribución|reconocimiento|paternité)
cc-by         creativecommons org licenses by
cc-by-sa      (under)? (an?|the)? cc by sa
cc-by-sa      (creative_commons)? attribution share_?alike
cc-by-sa      (creative_commons)? namensnennung weitergabe unter gleichen bedingungen
cc-by-sa      creativecommons org licenses by sa
cc-by-nd      (under)? (an?|the)? cc by nd
cc-by-nd      (creative_commons)? attribution no_?deriv(s|atives|ative_works)
cc-by-nd      creativecommons org licenses by nd
cc-by-nc      cc by nc
cc-by-nc      under (an?|the)? cc by nc
cc-by-nc      (creative_commons)? attribution non_?commercial
cc-by-nc      (creative_commons)? namensnennung nicht kommerziell
cc-by-nc      creativecommons org licenses by nc
cc-by-nc-sa   (under)? (an?|the)? cc by nc sa
cc-by-nc-sa   (creative_commons)? attribution non_?commercial share_?alike
cc-by-nc-sa   creativecommons org licenses by nc sa
cc-by-nc-nd   (under)? (an?|the)? cc by nc nd
cc-by-nc-nd   (creative_commons)? attribution non_?commercial no_?deriv(s|atives|ative_works)
cc-by-nc-nd   creativecommons org licenses by nc nd
public-domain creativecommons org publicdomain mark
public-domain (released|placed|dedicated) (in|into|to) the public domain
public-domain this [^_]+ is in the public domain
odbl-1        open database licen[sc]e
odbl-1        odbl
odc-by-1      open data commons attribution
odc-by-1      odc by
pddl-1        public domain dedication and licen[sc]e
cdla-permissive (cdla|community_data_licen[sc]e_agreement) permissive
cdla-sharing  (cdla|community_data_licen[sc]e_agreement) sharing
ogl           open government licen[sc]e
etalab        licence ouverte
dl-de         datenlizenz deutschland
opl           open publication licen[sc]e
open-game     open game licen[sc]e
free-art      free art licen[sc]e
free-art      licence art libre
gutenberg     project gutenberg (tm)? licen[sc]e
openrail      openrail
openrail      responsible ai licen[sc]e
"""

_LICENSE_FAMILY_SIGNATURES = """
gpl           (gnu)? general public licen[sc]e
gpl           (gnu|under|under_the) gpl
gpl           gpl licen[sc]ed?
gpl           licence publique générale
gpl           licencia pública general
lgpl          (gnu)? (lesser|library) general public licen[sc]e
lgpl          lgpl
agpl          (gnu)? affero (general_public_licen[sc]e|gpl)
agpl          agpl
gfdl          gnu free documentation licen[sc]e
gfdl          gfdl
apache        apache (software)? licen[sc]ed?
bsd           bsd (style)? licen[sc]ed?
bsd           redistribution and use in source and binary forms with or without modification
mpl           mozilla public licen[sc]e
epl           eclipse public licen[sc]e
artistic      (perl|under_the) artistic licen[sc]e
cc            creative commons
proprietary   all rights reserved
proprietary   alle rechte vorbehalten
proprietary   tous droits réservés
proprietary   todos los derechos reservados
proprietary   tutti i diritti riservati
proprietary   todos os direitos reservados
proprietary   alle rechten voorbehouden
proprietary   proprietary and confidential
proprietary   confidential and proprietary
proprietary   end user licen[sc]e agreement
non-commercial for (personal)? (and)? non_?commercial (use|purposes) only
non-commercial for (research|academic|educational|personal) (use|purposes) only
"""

_GENERIC_SIGNATURES = """
unknown       licen[sc]ed under (the|an?)? [^_]+
unknown       (released|distributed|published) under ... licen[sc]e
unknown       spdx license identifier [^_]+
unknown       see (the)? (file)? (licen[sc]e|copying) (file|txt|md)? for
unknown       some rights reserved
unknown       sous licence [^_]+
unknown       bajo (la|una)? licencia [^_]+
unknown       lizenziert unter (der|einer)? [^_]+
"""

# When two rules of equal priority match the same span, the earlier rule takes precedence.
RULES = (
    *_parse_rules(DENIAL, 0.0, _NEGATION_SIGNATURES),
    *_parse_rules(SPECIFIC, 1.0, _LICENSE_TEXT_SIGNATURES),
    *_parse_rules(SPECIFIC, 0.9, _LICENSE_NAME_SIGNATURES),
    *_parse_rules(FAMILY, 0.7, _LICENSE_FAMILY_SIGNATURES),
    *_parse_rules(HINT, 0.3, _GENERIC_SIGNATURES),
)
