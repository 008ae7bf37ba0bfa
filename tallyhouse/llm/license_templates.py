"""Default text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """A reference text for a license, which is named by its SPDX identifier if it has one."""

    license: str
    category: str
    text: str


# Names and standard notices of common licenses, in their publishers' wording.
_LICENSE_TEXTS = {
    ("CC0-1.0", "public_domain"): ("CC0 1.0", "CC0 Public Domain Dedication"),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", "permissive"): (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    ("BSD", "permissive"): (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "BSD 2-Clause",
        "BSD 3-Clause",
    ),
    ("ISC", "permissive"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("BSL-1.0", "permissive"): ("Boost Software License, Version 1.0",),
    ("CC-BY-4.0", "permissive"): ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-3.0", "copyleft"): (
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 3.0",
    ),
    ("CC-BY-SA-4.0", "copyleft"): (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
    ),
    ("GPL-2.0", "copyleft"): (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
    ),
    ("GPL-3.0", "copyleft"): (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    ("LGPL", "copyleft"): ("GNU Lesser General Public License",),
    ("AGPL", "copyleft"): ("GNU Affero General Public License",),
    ("GFDL", "copyleft"): ("GNU Free Documentation License",),
    ("CC-BY-NC-4.0", "restricted"): (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    ("CC-BY-NC-SA-4.0", "restricted"): (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    ("CC-BY-NC-ND-4.0", "restricted"): (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    ("CC-BY-ND-4.0", "restricted"): (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    ("All-Rights-Reserved", "reserved"): ("All rights reserved",),
}

COMMON_LICENSES = tuple(
    Template(name, category, text)
    for (name, category), texts in _LICENSE_TEXTS.items()
    for text in texts
)
