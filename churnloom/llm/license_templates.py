"""Reference texts for detecting common licenses, labeled with their SPDX identifiers."""

from importlib import resources
from typing import NamedTuple

PROPRIETARY = "LicenseRef-Proprietary"


class LicenseTemplate(NamedTuple):
    license: str
    text: str


class LicenseText(NamedTuple):
    license: str
    title: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("the CC0 1.0 Universal Public Domain Dedication",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
}

# The standard GNU license header, and the name and version to substitute for each license.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation, either version {} of the License, or (at your option) any"
    " later version."
)
_GNU_EDITIONS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Grant clauses or standard headers for the other licenses.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied'
    " warranties, including, but not limited to, the implied warranties of merchantability and fitness for a"
    " particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any"
    " direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,"
    " procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however"
    " caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or"
    " otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}")
        for name in sorted({*_LICENSE_NAMES, *_GRANTS})
    ),
    *(
        LicenseTemplate(name, f"{prefix} under {title}.")
        for name, titles in _LICENSE_NAMES.items()
        for title in titles
        for prefix in ("Licensed", "Released", "This work is licensed")
    ),
    *(
        LicenseTemplate(name, _GNU_HEADER.format(*edition))
        for name, edition in _GNU_EDITIONS.items()
    ),
    *(LicenseTemplate(name, grant) for name, grant in _GRANTS.items()),
    LicenseTemplate(PROPRIETARY, "All rights reserved."),
)

# Related licenses have nearly identical text, so their titles are used to distinguish them.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "The Artistic License Preamble",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

FULL_TEXTS = tuple(
    LicenseText(
        name,
        title,
        (resources.files(__package__) / "license_texts" / f"{name}.txt").read_text(
            "utf-8"
        ),
    )
    for name, title in _TITLES.items()
)
