"""Licence recognition by sentences.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, and the identifiers found, in order, are matched against
rules.  Rules are tried in order at each place; the first that fits takes its
sentences, so a complete licence wins over the single sentences it is made of.
"""

from __future__ import annotations

import re
from string import digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from regrank.sources.tables import read_table

# Known sentences: identifier, and a pattern of the whole normalised sentence
# (small letters and digits, single blanks).  {under} stands for "licensed under
# the terms of the" and its shorter forms, {free} and {published} for the two ends
# of the notice that GNU programs carry in their files, {named} for a
# name that stands alone, {dated} for the date in a licence's heading.  {v} captures a version, {kind} the
# conditions of a Creative Commons licence, {spdx} identifiers of the SPDX list.
SENTENCES = {
    "gpl": r"{under}gnu general public license( gpl)?( (version|v) ?{v})?( only)?( or( at your option)? any later version)?",
    "lgpl": r"{under}gnu (lesser|library) general public license( (version|v) ?{v})?( only)?( or( at your option)? any later version)?",
    "agpl": r"{under}gnu affero general public license( (version|v) ?{v})?( only)?( or( at your option)? any later version)?",
    "gpl_free": r"{free}gnu general public license{published}",
    "lgpl_free": r"{free}gnu (lesser|library) general public license{published}",
    "agpl_free": r"{free}gnu affero general public license{published}",
    "gnu_version": r"(either )?version {v} of the license( only)?( or at your option any later version)?",
    "apache": r"{under}apache license( version {v})?( the license)?",
    "apache_limit": r"you may not use this file except in compliance with the license",
    "mozilla": r"this source code form is subject to the terms of the mozilla public license v ?{v}",
    "mit_name": r"{under}mit license",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc_grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": r"(\d )?redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": r"(\d )?redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer .*",
    "bsd_names": r"(\d )?neither the name .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "as_is": r"(the|this) software is provided .*as is.* warranty .*",
    "cc": r"{under}(creative commons|(creative commons )?cc) (attribution|by)( {kind})?( international| public| license)*( (version |v ?)?{v})?"
          r"( international| unported| generic| public| license)*( cc by( {kind})?( {v})?)?( international| license)*"
          r"( https? creativecommons org licenses .*)?( (which|that) permits .*)?",
    "gpl_text": r"gnu general public license version {v}{dated}",
    "lgpl_text": r"gnu (lesser|library) general public license version {v}{dated}",
    "agpl_text": r"gnu affero general public license version {v}{dated}",
    "apache_text": r"apache license version {v}{dated}( https? www apache org licenses)?",
    "gpl_named": r"{named}gnu general public license (version |v ?)?{v}( only| or later)?",
    "lgpl_named": r"{named}gnu (lesser|library) general public license (version |v ?)?{v}( only| or later)?",
    "agpl_named": r"{named}gnu affero general public license (version |v ?)?{v}( only| or later)?",
    "bsd3_named": r"{named}(new |modified |revised )?(bsd 3 clause|3 clause bsd)( new or revised)?( license)?",
    "bsd2_named": r"{named}(simplified )?(bsd 2 clause|2 clause bsd)( simplified)?( license)?",
    "cc0": r"{named}((creative commons )?cc0|creative commons zero)( v?{v})?( universal)?( public domain dedication)?( license)?",
    "eclipse": r"{named}eclipse public license( (version |v ?)?{v})?",
    "zlib": r"{named}zlib license",
    "boost": r"{named}boost software license( (version |v ?)?{v})?( august 17th 2003)?",
    "spdx": r"(.* )?spdx license identifier {spdx}",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "rights": r"(copyright .*)?all rights reserved( copyright)?",
}
# Rules in order: the licence, and the identifiers it takes one after another; a
# question mark makes one optional.  {v} and {kind} repeat what the sentences captured.
RULES = (
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_names as_is?"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary as_is?"),
    ("MIT", "mit_grant mit_notice as_is?"),
    ("MIT", "mit_name"),
    ("ISC", "isc_grant as_is?"),
    ("Apache-{v}", "apache apache_limit?"),
    ("MPL-{v}", "mozilla"),
    ("AGPL-{v}", "agpl_free gnu_version?"),
    ("LGPL-{v}", "lgpl_free gnu_version?"),
    ("GPL-{v}", "gpl_free gnu_version?"),
    ("AGPL-{v}", "agpl"),
    ("LGPL-{v}", "lgpl"),
    ("GPL-{v}", "gpl"),
    ("CC-BY{kind}-{v}", "cc"),
    ("AGPL-{v}", "agpl_text"),
    ("LGPL-{v}", "lgpl_text"),
    ("GPL-{v}", "gpl_text"),
    ("Apache-{v}", "apache_text"),
    ("AGPL-{v}", "agpl_named"),
    ("LGPL-{v}", "lgpl_named"),
    ("GPL-{v}", "gpl_named"),
    ("BSD-3-Clause", "bsd3_named"),
    ("BSD-2-Clause", "bsd2_named"),
    ("CC0-{v}", "cc0"),
    ("EPL-{v}", "eclipse"),
    ("Zlib", "zlib"),
    ("BSL-{v}", "boost"),
    ("{spdx}", "spdx"),
    ("Unlicense", "unlicense"),
)
# Identifiers of the SPDX list that a tag in a source file may name.
SPDX_IDS = (
    "0BSD", "AFL-3.0", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause",
    "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "CDDL-1.0", "ECL-2.0", "EPL-1.0", "EPL-2.0",
    "EUPL-1.2", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0", "MPL-1.1",
    "MPL-2.0", "MS-PL", "NCSA", "OFL-1.1", "PostgreSQL", "PSF-2.0", "Python-2.0", "Ruby", "Unlicense", "UPL-1.0", "WTFPL", "X11", "Zlib",
)
# Every known sentence has one of these or the short name of a BSD or Creative Commons licence; a text
# without any is not cut up.  They are parts of single words, as any blanks and
# signs may stand between words.
STEMS = ("licen", "permi", "redistrib", "warrant", "unencumbered", "reserved", "commons")
_SHORT_NAME = re.compile(r"cc[^a-z0-9]+(?:by|attribution)|\bcc0\b|\b(?:bsd|clause)\b")

_PHRASES = {
    "{under}": r"(this .* )?(licensed|distributed|released|available) under (the )?(terms of )?(the |an? )?",
    "{free}": r"(.* is free software )?(you (can|may) )?redistribute (it )?and or modify (it )?under the terms of (version {v} of )?the ",
    "{published}": r"( (version |v ?)?{v})?( only)? as published by the free software foundation( inc)?"
                   r"( (either )?version {v}( of the license)?( only)?( or at your option any later version)?)?",
}
_PHRASES |= {
    "{dated}": r"( \d+)? (january|february|june|november) \d{4}",
    "{named}": f"({_PHRASES['{under}']}|(this .* )?(the )?license (is )?)?(the )?",
}
_KINDS = {"-NC": "nc|non ?commercial", "-SA": "sa|share ?alike", "-ND": "nd|no ?deriv(?:ative)?s"}
# The full stop of "v. 2.0" ends no sentence, nor does the colon of an SPDX tag or of "License: MIT".
_ENDS = re.compile(r"(?:(?:(?<!\b[vV])[.;!?]|(?<!Identifier)(?<!License):)(?=\s|$)|\n\s*(?:\n|(?=\d[.)] )))\s*")
_SEPARATORS = re.compile(r"(?:[^a-z0-9.]|\.(?!\d)|(?<!\d)\.)+")
# SPDX identifiers by their normalised form, longer ones first, as "gpl 2.0 or later" begins with "gpl 2.0".
_TAGS = dict(sorted(((_SEPARATORS.sub(" ", i.lower()), i) for i in SPDX_IDS), key=lambda t: -len(t[0])))


def _known() -> list[tuple[str, re.Pattern]]:
    kind = f"(?:{'|'.join(_KINDS.values())})"
    tag = f"(?:{'|'.join(map(re.escape, _TAGS))})"
    parts = {"v": r"\d+(?:\.\d+)*", "kind": f"{kind}(?: {kind})*", "spdx": f"{tag}(?: (?:or|and) {tag})*"}

    def group(m: re.Match) -> str:
        # a pattern may capture the same thing at several places, so names carry the place
        return f"(?P<{m[1]}{m.start()}>{parts[m[1]]})"

    def whole(pattern: str) -> str:
        for sign, phrase in _PHRASES.items():
            pattern = pattern.replace(sign, phrase)
        return re.sub(r"\{(v|kind|spdx)\}", group, pattern)
    return [(name, re.compile(whole(p))) for name, p in SENTENCES.items()]


def may_hold_licence(text: str) -> bool:
    """False only where no known sentence can be in the text."""
    small = text.lower()
    return any(s in small for s in STEMS) or _SHORT_NAME.search(small) is not None


def sentence_ids(text: str, known=None) -> list[tuple[str, dict]]:
    """Known licence sentences of the text, in order, with what they captured.

    A line break ends a sentence only before a blank line or a numbered clause;
    a sentence that is not known is tried again line by line, for licence lines
    that stand among other text.
    """
    known, found = known or _known(), []

    def look_up(sentence: str) -> bool:
        plain = _SEPARATORS.sub(" ", sentence.lower()).strip()
        for name, pattern in known:
            if m := pattern.fullmatch(plain):
                found.append((name, {k.rstrip(digits): v for k, v in m.groupdict().items() if v}))
                return True
        return False

    for sentence in _ENDS.split(text):
        if may_hold_licence(sentence) and not look_up(sentence) and "\n" in sentence:
            for line in sentence.split("\n"):
                look_up(line)
    return found


def match_rules(ids: list[tuple[str, dict]]) -> list[str]:
    """Licences of a sequence of known sentences, in order of appearance."""
    names, at, found = [name for name, _ in ids], 0, []
    while at < len(names):
        for licence, needed in RULES:
            end = at
            for part in needed.split():
                if end < len(names) and names[end] == part.rstrip("?"):
                    end += 1
                elif not part.endswith("?"):
                    break
            else:
                caught = {k: v for _, c in ids[at:end] for k, v in c.items()}
                kind = "".join(k for k, p in _KINDS.items() if re.search(rf"\b(?:{p})\b", caught.get("kind", "")))
                tags = re.sub("|".join(map(re.escape, _TAGS)), lambda m: _TAGS[m[0]], caught.get("spdx", ""))
                name = licence.replace("{kind}", kind).replace("{spdx}", tags.replace(" or ", " OR ").replace(" and ", " AND "))
                found.append(name.replace("{v}", caught["v"]) if "v" in caught else name.replace("-{v}", ""))
                at = end
                break
        else:
            at += 1
    return found


def licences_of(text: str | None, known=None) -> tuple[list[str], list[str]]:
    """(licences, identifiers of known sentences) of a text; a null text has neither."""
    if not text or not may_hold_licence(text):
        return [], []
    ids = sentence_ids(text, known)
    return match_rules(ids), [name for name, _ in ids]


def _scan(batches):
    known = _known()
    for b in batches:
        found = [licences_of(t, known) for t in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [b.column(0), *[pa.array([f[i] for f in found], pa.list_(pa.string())) for i in (0, 1)]],
            names=["doc_id", "licences", "sentences"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) per row of ``docs`` (doc_id, text).

    Both lists keep the text's order and repeats; they are empty where nothing
    is recognised.
    """
    schema = docs.selectExpr("doc_id", "array('') AS licences", "array('') AS sentences").schema
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document, and the licence sentences recognised."""
    return scan_licences(read_table(spark, root, "documents"))
