"""Usual wordings of common licences by SPDX identifier: short notices, standard headers and full texts.

The full texts are the files in ``licenses``.  LGPL-2.1 and BSD-2-Clause are there so that
their texts are not taken for their near relatives.
"""

from __future__ import annotations

from importlib.resources import files

PHRASES = ["under the {}", "under a {}", "terms of the {}", "licensed under {}", "released under {}", "distributed under {}", "available under {}"]

NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT/X11 License", "MIT-style license", "Expat License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "BSD-style license"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-Share Alike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-Non-Commercial 4.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 license", "Creative Commons Zero", "Creative Commons CC0"],
}

# Full name, short name and version.
GNU = {
    "GPL-2.0": ("General Public License", "GPL", "2"),
    "GPL-3.0": ("General Public License", "GPL", "3"),
    "LGPL-2.1": ("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("Affero General Public License", "AGPL", "3"),
}
GNU_NAMES = ["GNU {0}, version {2}", "GNU {0} v{2}", "GNU {0} {2}", "GNU {1} version {2}", "GNU {1} v{2}", "GNU {1}v{2}", "{1} version {2}", "{1} v{2}", "{1}v{2}", "{1} {2}"]
GNU_GRANT = "you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, "
GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
GNU_HEADERS = [
    "version {2} of the GNU {0}",
    GNU_GRANT + "version {2} of the License.",
    GNU_GRANT + "either version {2} of the License, or (at your option) any later version.",
    "This program is free software: " + GNU_GRANT + "either version {2} of the License, or (at your option) any later version." + GNU_WARRANTY,
]

HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
        ' writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": ["opensource.org/licenses/MIT"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with"
        " this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "mozilla.org/MPL/2.0",
    ],
    "CC-BY-4.0": ["creativecommons.org/licenses/by/4.0"],
    "CC-BY-SA-4.0": ["creativecommons.org/licenses/by-sa/4.0"],
    "CC-BY-NC-4.0": ["creativecommons.org/licenses/by-nc/4.0"],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to"
        " the public domain worldwide. This software is distributed without any warranty. You should have received a copy of the CC0 Public"
        " Domain Dedication along with this software.",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
}


def full_text(license: str) -> str:
    return (files(__package__) / "licenses" / f"{license}.txt").read_text("utf-8")


def usual_wordings() -> dict[str, list[str]]:
    """All wordings of each licence."""
    out = {}
    for license in [*NAMES, *GNU]:
        gnu = GNU.get(license, ())
        names = NAMES.get(license) or [name.format(*gnu) for name in GNU_NAMES]
        headers = HEADERS.get(license) or [header.format(*gnu) for header in GNU_HEADERS if gnu]
        text = full_text(license)
        # The terms of short licences often stand without their disclaimer, or with another one.
        terms = [text[: text.index(start)] for start in ("THE SOFTWARE IS PROVIDED", "THIS SOFTWARE IS PROVIDED") if start in text]
        short = [phrase.format(name) for name in names for phrase in PHRASES]
        out[license] = [*short, f"SPDX-License-Identifier: {license}", *headers, *terms, text]
    return out
