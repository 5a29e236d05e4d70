"""Phrases that identify licenses, normalized to lowercase words separated by single spaces."""

from itertools import permutations, product

# Creative Commons clauses that can be added to attribution (BY), with their spellings.
_CLAUSES = {
    "NC": ["nc", "noncommercial", "non commercial"],
    "ND": [
        "nd",
        "noderivatives",
        "noderivs",
        "no derivatives",
        "no derivs",
        "no derivative works",
    ],
    "SA": ["sa", "sharealike", "share alike"],
}
_VARIANTS = [(), ("NC",), ("ND",), ("SA",), ("NC", "ND"), ("NC", "SA")]


def _build_creative_commons_phrases(*prefixes: str) -> dict[str, str]:
    """Map every combination of prefix, clause order and spelling to its CC-BY identifier."""
    return {
        " ".join(words): "-".join(("CC-BY", *variant))
        for variant in _VARIANTS
        for clauses in permutations(variant)
        for words in product(prefixes, *map(_CLAUSES.get, clauses))
    }


# License names as they appear in prose.
_NAMES = {
    "affero general public license": "AGPL",
    "agplv3": "AGPL-3.0",
    "apache 2 0 license": "Apache-2.0",
    "apache license": "Apache",
    "apache software license": "Apache",
    "artistic license": "Artistic",
    "boost software license": "BSL",
    "bsd 2 clause": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "bsd license": "BSD",
    "bsd style license": "BSD",
    "business source license": "BUSL",
    "cc0": "CC0",
    "common development and distribution license": "CDDL",
    "eclipse public license": "EPL",
    "european union public license": "EUPL",
    "gnu affero general public license": "AGPL",
    "gnu agpl": "AGPL",
    "gnu free documentation license": "GFDL",
    "gnu general public license": "GPL",
    "gnu gpl": "GPL",
    "gnu lesser general public license": "LGPL",
    "gnu lgpl": "LGPL",
    "gnu library general public license": "LGPL",
    "gplv2": "GPL-2.0",
    "gplv3": "GPL-3.0",
    "isc license": "ISC",
    "lgplv2": "LGPL-2.0",
    "lgplv2 1": "LGPL-2.1",
    "lgplv3": "LGPL-3.0",
    "mit license": "MIT",
    "mozilla public license": "MPL",
    "open database license": "ODbL",
    "server side public license": "SSPL",
    "sil open font license": "OFL",
    "zlib license": "Zlib",
    **_build_creative_commons_phrases(
        "cc by", "cc attribution", "creative commons attribution"
    ),
}
# Normalized license URLs.
_LINKS = {
    "apache org licenses license": "Apache",
    "creativecommons org publicdomain zero": "CC0",
    "eclipse org legal epl": "EPL",
    "gnu org licenses agpl": "AGPL",
    "gnu org licenses fdl": "GFDL",
    "gnu org licenses gpl": "GPL",
    "gnu org licenses lgpl": "LGPL",
    "gnu org licenses old licenses gpl": "GPL",
    "gnu org licenses old licenses lgpl": "LGPL",
    "mozilla org mpl": "MPL",
    "opendatacommons org licenses odbl": "ODbL",
    "opensource org licenses bsd": "BSD",
    "opensource org licenses isc": "ISC",
    "opensource org licenses mit": "MIT",
    "unlicense org": "Unlicense",
    **_build_creative_commons_phrases("creativecommons org licenses by"),
}
# Opening words of short license texts.
_GRANTS = {
    "permission is hereby granted free of charge": "MIT",
    "permission to use copy modify and or distribute this software": "ISC",
    "redistribution and use in source and binary forms": "BSD",
    "this is free and unencumbered software": "Unlicense",
}
_EXCEPTIONS = {
    "classpath exception": "Classpath-exception",
    "commons clause": "Commons-Clause",
    "gcc runtime library exception": "GCC-exception",
}

# Phrase-to-identifier mappings, keyed by phrase kind.
PHRASES = {
    "name": _NAMES
    | {name.replace("license", "licence"): value for name, value in _NAMES.items()},
    "link": _LINKS,
    "notice": _GRANTS,
    "exception": _EXCEPTIONS,
    "reservation": {"all rights reserved": "all-rights-reserved"},
    "tag": {"spdx license identifier": ""},
    "field": dict.fromkeys(["licence", "license", "license expression"], ""),
}
