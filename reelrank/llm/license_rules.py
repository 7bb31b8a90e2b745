"""Licence signatures: phrases whose places are counted, and the ordered rules for everything else.

A rule is ``label | pattern``.  Rules stand in order of priority.  Patterns are regular
expressions over lower-case text in which ``~`` stands for anything between two words.
A text is tried against a rule only if it has one of the rule's keywords, which follow from
the pattern.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Phrases whose every place is reported, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Sentences of licence texts and notices.
NOTICES = r"""
mit | permission~is~hereby~granted~free~of~charge~to~any~person~obtaining~a~copy
isc | permission~to~use~copy~modify~and(~or)?~distribute~this~software~for~any~purpose
0bsd | permission~to~use~copy~modify~and~or~distribute~this~software~for~any~purpose~with~or~without~fee~is~hereby~granted~the~software
hpnd | permission~to~use~copy~modify~and~distribute~this~software~and~its~documentation
bsd-4-clause | redistribution~and~use~in~source~and~binary~forms[^|]{1,1200}all~advertising~materials
bsd-3-clause | redistribution~and~use~in~source~and~binary~forms[^|]{1,1200}neither~the~names?
bsd-2-clause | redistribution~and~use~in~source~and~binary~forms
agpl | affero~general~public~licen[cs]e
lgpl | lesser~general~public~licen[cs]e
lgpl | library~general~public~licen[cs]e
gpl-or-later | general~public~licen[cs]e[^|]{1,120}(any|or)~later~version
gfdl | free~documentation~licen[cs]e
unlicense | free~and~unencumbered~software~released~into~the~public~domain
wtfpl | do~what~the~fuck~you~want~to~public~licen[cs]e
zlib | altered~source~versions~must~be~plainly~marked
zlib | this~software~is~provided~as~is~without~any~express~or~implied~warranty
bsl-1.0 | boost~software~licen[cs]e
cc0-1.0 | dedicated~(the|this)~work~to~the~public~domain
public-domain | (is|are|in|into|to)~the~public~domain
no-derivatives | no~derivatives?
non-commercial | (for~)?(noncommercial|non~commercial)~(use|purposes)~only
no-ai-training | (may|must)~not~be~used~(for|to)~(machine~learning|train)
proprietary | proprietary~and~confidential
proprietary | confidential~and~proprietary
proprietary | unauthorized~(copying|use|reproduction|distribution)
proprietary | without~(the~)?(prior|express)~written~(permission|consent)
proprietary | trade~secrets?~of
reserved | (some|no|certain)~rights~reserved
reserved | tous~droits~réservés
reserved | alle~rechte~vorbehalten
reserved | todos~los~derechos~reservados
copyright | copyright~(c~)?(19|20)[0-9]{2}
copyright | copyright~by
copyright | copyrighted~(material|work|content)
"""

#: Creative Commons licences: the parts that may follow "by", and the versions there are.
COMMONS = ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")

#: Licences known by name: identifier without version | name | versions.
NAMED = r"""
apache | apache | 2.0 1.1 1.0
agpl | (gnu~)?(agpl|affero~general~public) | 3.0 1.0
lgpl | (gnu~)?(lgpl|lesser~general~public) | 3.0 2.1 2.0
gpl | (gnu~)?(gpl|general~public) | 3.0 2.0 1.0
mpl | (mpl|mozilla~public) | 2.0 1.1 1.0
epl | (epl|eclipse~public) | 2.0 1.0
cddl | (cddl|common~development~and~distribution) | 1.1 1.0
eupl | (eupl|european~union~public) | 1.2 1.1 1.0
artistic | artistic | 2.0 1.0
afl | (afl|academic~free) | 3.0 2.1 2.0 1.2 1.1
osl | (osl|open~software) | 3.0 2.1 2.0 1.1 1.0
cpl | (cpl|common~public) | 1.0
lppl | (lppl|latex~project~public) | 1.3 1.2 1.1 1.0
ofl | (ofl|open~font) | 1.1 1.0
odbl | (odbl|open~database) | 1.0
odc-by | (odc~by|open~data~commons~attribution) | 1.0
cecill | cecill | 2.1 2.0 1.0
zpl | (zpl|zope~public) | 2.1 2.0 1.1
php | php | 3.01 3.0
python | (python|psf) | 2.0
ms-pl | microsoft~public |
ms-rl | microsoft~reciprocal |
bsd-4-clause | (original~bsd|bsd~4~clause) |
bsd-3-clause | (new~bsd|modified~bsd|bsd~3~clause|3~clause~bsd) |
bsd-2-clause | (simplified~bsd|freebsd|bsd~2~clause|2~clause~bsd) |
bsd | bsd |
mit | (mit|expat) |
isc | isc |
zlib | zlib(~libpng)? |
bsl | (boost~software|bsl) | 1.0
unlicense | unlicense |
ncsa | (university~of~illinois~)?ncsa |
upl | (upl|universal~permissive) | 1.0
openssl | openssl |
sspl | (sspl|server~side~public) | 1.0
elastic | elastic | 2.0
busl | (busl|business~source) | 1.1
"""


#: Words too frequent to tell whether a rule is worth trying, if its pattern has another.
FREQUENT = frozenset("license licence licensed released distributed available under terms version public general "
                     "software university original modified common free open new what the".split())


class Rule(NamedTuple):
    label: str
    #: Every match has at least one of these words.
    keywords: frozenset[str]
    pattern: re.Pattern
    #: How surely a match means that the licence applies.
    weight: float


_GAP = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def _compile(pattern: str) -> re.Pattern:
    """``~?`` is an optional gap, ``~`` a gap; a match begins and ends at word ends."""
    return re.compile(r"(?<![^\x00-\x2f\x3a-\x60\x7b-\x7f])(?:" + pattern.replace("~", _GAP)
                      .replace(_GAP + "?", f"(?:{_GAP})?") + r")(?![^\x00-\x2f\x3a-\x60\x7b-\x7f])")


def wordings(pattern: str) -> set[str]:
    """All texts that a pattern stands for, with ``*`` where it takes any of many characters."""
    def read(at: int) -> tuple[set[str], int]:
        whole, line = set(), {""}
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                whole, line, at = whole | line, {""}, at + 1
                continue
            if pattern[at] == "(":
                piece, at = read(at + 1)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                letters = pattern[at + 1:end]
                piece, at = set(letters) if letters.isalpha() else {"*"}, end
                if pattern[at + 1:at + 2] == "{":
                    at = pattern.index("}", at)
            else:
                piece = {pattern[at]}
            at += 1
            if pattern[at:at + 1] == "?":
                piece, at = piece | {""}, at + 1
            line = {before + after for before in line for after in piece}
        return whole | line, at

    return read(0)[0]


def _keywords(pattern: str) -> frozenset[str]:
    """The most telling word of each wording: not a frequent one if possible, and long."""
    return frozenset(max((word for word in wording.split("~") if word.isalnum()),
                         key=lambda word: (word not in FREQUENT, len(word))) for wording in wordings(pattern))


def _rule(label: str, pattern: str, weight: float) -> Rule:
    return Rule(label, _keywords(pattern), _compile(pattern), weight)


def _lines(table: str) -> list[list[str]]:
    return [[part.strip() for part in re.split(r" \|(?: |$)", line)] for line in table.strip().splitlines()]


def _number(version: str) -> str:
    """A version in running text, whose final zero is often left out."""
    return version.replace(".0", "(~0)?").replace(".", "~")


def patterns() -> list[tuple[str, str, float]]:
    """Label, pattern and weight of all rules in order of priority: identifiers, versions, grants, sentences, names alone."""
    named = [(label, name, versions.split()) for label, name, versions in _lines(NAMED)]
    found = []
    for version in COMMONS_VERSIONS:
        for kind in COMMONS:
            tag = f"{kind.replace('-', '~')}~{_number(version)}"
            found.append((f"cc-{kind}-{version}", f"cc~{tag}", 1.0))
            found.append((f"cc-{kind}-{version}", f"creativecommons~org~licenses~{tag}", 1.0))
    for label, name, versions in named:
        for version in versions:
            found.append((f"{label}-{version}", f"{name}(~licen[cs]e)?(~(version|v))?~v?{_number(version)}", 1.0))
        found.append((label, f"spdx~license~identifier~{label.replace('-', '~')}", 1.0))
        found.append((label, f"(licensed|released|distributed|available)~under~(the~)?(terms~of~the~)?{name}", 0.9))
    found += [(label, pattern, 0.8) for label, pattern in _lines(NOTICES)]
    found += [(label, f"{name}~licen[cs]e", 0.7) for label, name, _ in named]
    return found


def build_rules() -> list[Rule]:
    """All rules in order of priority."""
    return [_rule(*each) for each in patterns()]
