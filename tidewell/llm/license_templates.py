"""Notice templates for detecting common licenses, based on each license's official or recommended wording."""

import re
from itertools import product
from typing import NamedTuple

SHINGLE_WORDS = 3
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.1", "2.0", "1.0")
# Spelling variants of each term, with the version 4.0 spelling first.
_CC_TERMS = {
    "BY": ["Attribution"],
    "SA": ["ShareAlike", "Share Alike"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}


class LicenseTemplate(NamedTuple):
    """One wording of a license notice. ``license`` is the SPDX identifier, if there is one."""

    license: str
    category: str
    text: str


def _build_name_templates(
    license_id: str, category: str, *names: str
) -> list[LicenseTemplate]:
    """Build templates for a license's tags and names, both standalone and as in "licensed under <name>"."""
    texts = [
        f"SPDX-License-Identifier: {license_id}",
        *(f"under {name}" for name in names),
        f"License: {license_id}",
    ]
    for name in names:
        bare_name = re.sub("^(a|the) ", "", name)
        # A name shorter than one shingle needs an adjacent context word to be matched.
        texts += (
            [bare_name]
            if _has_full_shingle(bare_name)
            else [name, f"License: {bare_name}", f"{bare_name} Copyright"]
        )
    return _build_templates(license_id, category, texts)


def _build_templates(
    license_id: str, category: str, texts: list[str]
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(license_id, category, text)
        for text in dict.fromkeys(texts)
        if _has_full_shingle(text)
    ]


def _has_full_shingle(text: str) -> bool:
    return len(re.findall("[A-Za-z0-9]+", text)) >= SHINGLE_WORDS


def _build_gnu_templates(
    license_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"the GNU {variant}General Public License"
    notice = (
        f"you can redistribute it and/or modify it under the terms of {name} as published by the Free Software "
        f"Foundation, either version {version} of the License, or (at your option) any later version."
    )
    return [
        *_build_name_templates(license_id, COPYLEFT, f"{name}, version {version}"),
        LicenseTemplate(license_id, COPYLEFT, notice),
    ]


def _build_cc_templates(terms: str, category: str) -> list[LicenseTemplate]:
    """Build templates for every version of a Creative Commons license. Unversioned notices get an unversioned id."""
    spellings = product(*(_CC_TERMS[term] for term in terms.split("-")))
    titles = [f"Creative Commons {'-'.join(words)}" for words in spellings]
    templates = []
    for version in _CC_VERSIONS:
        license_id = f"CC-{terms}-{version}"
        full_names = [f"{title} {version}" for title in titles]
        url = f"creativecommons.org/licenses/{terms.lower()}/{version}"
        templates += _build_name_templates(
            license_id,
            category,
            f"CC {terms} {version}",
            f"a {full_names[0]}",
            f"the {full_names[0]}",
        )
        templates += _build_templates(license_id, category, [*full_names[1:], url])
    # The CC BY names are prefixes of all the other CC license names, so they need a suffix to disambiguate them.
    suffix = " License" if terms == "BY" else ""
    return (
        _build_templates(
            f"CC-{terms}",
            category,
            [name + suffix for name in (f"CC {terms}", *titles)],
        )
        + templates
    )


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

TEMPLATES = (
    *_build_name_templates("MIT", PERMISSIVE, "the MIT License"),
    LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    *_build_name_templates(
        "Apache-2.0",
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_NOTICE),
    *_build_name_templates("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    *_build_name_templates("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    *_build_name_templates("ISC", PERMISSIVE, "the ISC License"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    *_build_name_templates("Unlicense", PERMISSIVE, "the Unlicense"),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_name_templates("CC0-1.0", PERMISSIVE, "CC0 1.0"),
    *_build_cc_templates("BY", PERMISSIVE),
    *_build_cc_templates("BY-SA", COPYLEFT),
    *_build_name_templates("MPL-2.0", COPYLEFT, "the Mozilla Public License 2.0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA_NOTICE),
    *_build_gnu_templates("GPL-2.0", "", "2"),
    *_build_gnu_templates("GPL-3.0", "", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser ", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser ", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero ", "3"),
    *_build_cc_templates("BY-NC", RESTRICTED),
    *_build_cc_templates("BY-ND", RESTRICTED),
    *_build_cc_templates("BY-NC-SA", RESTRICTED),
    *_build_cc_templates("BY-NC-ND", RESTRICTED),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
)
