"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text that identifies `license`. Matching ignores case and punctuation.

    A `strict` template matches only passages that contain all of its shingles. Use it for notices
    that differ from another license's by just a word or two.
    """

    license: str
    text: str
    strict: bool = False


# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Short declarations and the openings of standard notices, keyed by SPDX identifier if one exists.
_NOTICE_TEXTS = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL": ("GNU Affero General Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        f"CC-{abbreviation}-4.0": (f"CC {abbreviation} 4.0", f"Commons {full_name} 4.0")
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    },
    "All-Rights-Reserved": ("All rights reserved",),
}

_GPL_NOTICE = "GNU General Public License as published by the Free Software Foundation"

# License URLs, and notices that are nearly identical across related licenses or versions.
_STRICT_NOTICE_TEXTS = {
    "Apache-2.0": "apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": f"{_GPL_NOTICE}; either version 2",
    "GPL-3.0": f"{_GPL_NOTICE}, either version 3",
    "MPL-2.0": "Mozilla Public License, v. 2.0",
    "CC0-1.0": "creativecommons.org/publicdomain/zero/1.0",
    **{
        f"CC-{abbreviation}-4.0": f"creativecommons.org/licenses/{abbreviation.lower()}/4.0"
        for abbreviation in _CREATIVE_COMMONS
    },
}

# Licenses that source files declare with an SPDX tag starting with the license name.
_TAGGED_LICENSES = "Apache-2.0 MIT BSD ISC GPL-2.0 GPL-3.0 LGPL AGPL GFDL MPL-2.0 Unlicense CC0-1.0".split()

TEMPLATES = (
    *(
        LicenseTemplate(name, text)
        for name, notices in _NOTICE_TEXTS.items()
        for text in notices
    ),
    *(
        LicenseTemplate(name, text, strict=True)
        for name, text in _STRICT_NOTICE_TEXTS.items()
    ),
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}", strict=True)
        for name in _TAGGED_LICENSES
    ),
)
