"""Default templates for licence detection: short licence texts, notices and references.

Long licences are represented only by their title and standard notice. To match their full texts,
pass them as additional templates.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or rights notice to match, with its SPDX identifier and category."""

    license: str
    category: str
    text: str


# Published texts of the short licences, and standard notices for the longer ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {endorsement} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS
ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated
but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# SPDX identifier -> (category, aliases, template texts).
_LICENSES = {
    "MIT": ("permissive", ["MIT License"], [_MIT]),
    "BSD-2-Clause": (
        "permissive",
        ["BSD 2-Clause License"],
        [_BSD.format(endorsement="")],
    ),
    "BSD-3-Clause": (
        "permissive",
        ["BSD 3-Clause License", "New BSD License"],
        [_BSD.format(endorsement=_BSD_ENDORSEMENT)],
    ),
    "ISC": ("permissive", ["ISC License"], [_ISC.format(condition=_ISC_CONDITION)]),
    "0BSD": ("permissive", ["BSD Zero Clause License"], [_ISC.format(condition="")]),
    "Zlib": ("permissive", ["zlib License"], [_ZLIB]),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
        [_APACHE_NOTICE, "Apache License Version 2.0, January 2004"],
    ),
    "Unlicense": ("public_domain", ["Unlicense"], [_UNLICENSE_GRANT]),
    "CC0-1.0": ("public_domain", ["CC0 1.0"], ["CC0 1.0 Universal"]),
    "MPL-2.0": (
        "weak_copyleft",
        ["Mozilla Public License 2.0"],
        [_MOZILLA_NOTICE, "Mozilla Public License Version 2.0"],
    ),
    "LicenseRef-All-Rights-Reserved": ("reserved", [], ["All rights reserved."]),
}

# GNU licence abbreviation -> (category, name, versions).
_GNU_LICENSES = {
    "GPL": ("copyleft", "GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("weak_copyleft", "GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("copyleft", "GNU Affero General Public License", ["3.0"]),
}

# Creative Commons licence abbreviation -> (category, name).
_CREATIVE_COMMONS_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
}
_CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for each licence's texts, SPDX tag and references ("under the <name>")."""
    licenses = _LICENSES | _build_gnu_licenses() | _build_creative_commons_licenses()
    return [
        LicenseTemplate(spdx_id, category, text)
        for spdx_id, (category, names, texts) in licenses.items()
        for text in [
            *texts,
            f"SPDX-License-Identifier: {spdx_id}",
            *(
                f"{prefix} {name}"
                for name in names
                for prefix in ("under", "under the", "of the")
            ),
        ]
    ]


def _build_gnu_licenses() -> dict[str, tuple]:
    licenses = {}
    for abbrev, (category, name, versions) in _GNU_LICENSES.items():
        licenses[f"LicenseRef-{abbrev}-Any-Version"] = (category, [name], [])
        for full_version in versions:
            version = full_version.removesuffix(".0")
            licenses[f"{abbrev}-{full_version}"] = (
                category,
                [
                    f"{name}, version {version}",
                    f"{name} v{version}",
                    f"{abbrev}v{version}",
                ],
                [
                    _GNU_NOTICE.format(name=name, version=version),
                    f"{name} Version {version}",
                ],
            )
    return licenses


def _build_creative_commons_licenses() -> dict[str, tuple]:
    return {
        f"CC-{abbrev}-{version}": (
            category,
            [f"CC {abbrev} {version}", f"Creative Commons {name} {version}"],
            [f"under a Creative Commons {name} {version}"],
        )
        for abbrev, (category, name) in _CREATIVE_COMMONS_LICENSES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    }
