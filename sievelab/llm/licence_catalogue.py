"""Texts of common public licences and the notices that refer to them, keyed by SPDX identifier."""

from collections.abc import Iterator

# Canonical digests of licences too long to embed: one for the full text and, if the licence has an appendix, one for
# the text without it. Regenerate with `licences.build_licence_catalogue` whenever `licences.canonicalize_text` changes.
LONG_TEXT_DIGESTS = [
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2", "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019"),
    ("GFDL-1.3", "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83"),
    ("GPL-1.0", "d7498458a581be1ab5070a941c489e87f63108ce934675e0120c235f88fcada0"),
    ("GPL-1.0", "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa"),
    ("GPL-2.0", "c84a18dc89c97e4459ec2ad0f726ea3447ad04c5d1ba5a621a1dcbb5a1ce4f4e"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-3.0", "a95b7955332b6dcabb113c9608b12c6d0554296f8dc4bfd5482a0247d14bcf32"),
    ("GPL-3.0", "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d"),
    ("LGPL-2.0", "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6"),
    ("LGPL-2.0", "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93"),
    ("LGPL-2.1", "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "8adcd43e7a5fd04c94308e3e7d7fdd1327ccbfaa9b0ebba97fe1d359f198f574"),
    ("MPL-2.0", "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"),
]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_CLAUSES = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
]

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Licence families as (short name, title, versions).
_VERSIONED_LICENCES = [
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_NOTICE_PREFIXES = [
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This software is licensed under",
    "This work is licensed under",
]


def _iter_short_texts() -> Iterator[tuple[str, str]]:
    yield "MIT", MIT
    yield "ISC", _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", _ISC.format(condition="")
    yield "Zlib", _ZLIB
    for count in (2, 3):
        for bullet in ("{}.", "*"):
            clauses = [
                f"{bullet.format(number)} {clause}"
                for number, clause in enumerate(_BSD_CLAUSES[:count], 1)
            ]
            yield f"BSD-{count}-Clause", _BSD.format(clauses="\n\n".join(clauses))


def _iter_headers() -> Iterator[tuple[str, str]]:
    yield "Apache-2.0", _APACHE_HEADER
    yield "Apache-2.0", _APACHE_HEADER.partition("\n\n")[0]
    yield "MIT", MIT.partition("\n\n")[0]
    yield "MPL-2.0", _MPL_HEADER
    for family, title, versions in _VERSIONED_LICENCES:
        for version in versions if family.endswith("GPL") else []:
            for work in ("program", "library"):
                header = _GNU_HEADER.format(
                    work=work, title=title, version=version.removesuffix(".0")
                )
                yield f"{family}-{version}-or-later", header


def _iter_licence_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each licence identifier with the aliases that notices use for it."""
    for licence in (
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC0-1.0",
        "ISC",
        "MIT",
        "Zlib",
    ):
        yield licence, []
    yield "Unlicense", ["the Unlicense"]
    for family, title, versions in _VERSIONED_LICENCES:
        for version in versions:
            version_numbers = sorted({version, version.removesuffix(".0")})
            prefixes = [
                f"the {title}, version ",
                f"the {title} v",
                f"the {title} ",
                f"the {family}v",
            ]
            yield f"{family}-{version}", [
                prefix + number for prefix in prefixes for number in version_numbers
            ]
    for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
        expanded_terms = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{terms}-{version}", [
                f"a Creative Commons {expanded_terms} {version} {scope} License"
            ]


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) pairs for all built-in licence texts, headers and notices."""
    for licence, text in _iter_short_texts():
        for title in (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        ):
            yield licence, f"{title}\n\n{text}"
    yield from _iter_headers()
    for licence, aliases in _iter_licence_aliases():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield licence, f"License: {licence}"
        for name in (licence, f"the {licence} License", *aliases):
            yield from ((licence, f"{prefix} {name}.") for prefix in _NOTICE_PREFIXES)
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
