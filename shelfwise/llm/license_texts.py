"""Built-in licence definitions: full texts or digests, and common notices."""

from __future__ import annotations

from collections.abc import Iterator

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Licence texts and standard headers, as published by the licence stewards.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2_CLAUSE = _BSD_TEMPLATE.format("")
BSD_3_CLAUSE = _BSD_TEMPLATE.format("""
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
""")

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ZERO_BSD = _ISC_TEMPLATE.format("")
ISC = _ISC_TEMPLATE.format(
    ", provided that the above copyright notice and this permission notice appear in all copies"
)

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER_TEMPLATE = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# SPDX identifier, category and full-text ``canonical_sha256`` of each long licence.
FULL_TEXT_DIGESTS = (
    (
        "Apache-2.0",
        "permissive",
        "ac5216df9fb59fb9ba50ce9568a88c76e626d30d092542b42018dc9b66aebcb8",
    ),
    (
        "CC0-1.0",
        "public-domain",
        "732fc56341fee6066d2eb095f52043329bd950ef736fbb6927c1112c0c961179",
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        "3353536de5b62752d55e73760631a6ff0638d28d1a167ac638b5c511fbdc79f4",
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        "20392cbf44e547067173a6c75c97cea45d9b5890973b118ddb960ea5432f630a",
    ),
    (
        "LGPL-2.1-only",
        "copyleft",
        "fea0f33ac008169bc71b2d11b6f8656e0a175a861c04d69db3cd923660093c5d",
    ),
    (
        "LGPL-3.0-only",
        "copyleft",
        "8517fd416d65d58d90e82e2d4699c7387ee111e5f57e2905844276d2639d4b55",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "7c6401b6fb6c1e72ec53b0032ac0f67da0fdde4bb758c7e7f4448e4475287d45",
    ),
)

# Canonical start and end markers of licences that can only be distinguished by their full text.
HEADER_DELIMITERS = (
    ("redistributionanduse", "suchdamage"),
    ("permissiontousecopy", "performanceofthissoftware"),
)

# Prefixes that precede the licence name in a one-sentence notice.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "Content is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_LABELS = ("License:", "SPDX-License-Identifier:")

# Short name, full name and versions of the GNU licences.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
# Short name, full name and category of the Creative Commons licences.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def iter_known_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield the SPDX identifier, category and text of every known licence variant."""
    for spdx_id, title, text in (
        ("MIT", "MIT License", MIT),
        ("MIT", "The MIT License (MIT)", MIT),
        ("BSD-2-Clause", "BSD 2-Clause License", BSD_2_CLAUSE),
        ("BSD-3-Clause", "BSD 3-Clause License", BSD_3_CLAUSE),
        ("ISC", "ISC License", ISC),
        ("0BSD", "BSD Zero Clause License", ZERO_BSD),
    ):
        yield spdx_id, "permissive", text
        yield spdx_id, "permissive", f"{title}\n{text}"
    yield "MIT", "permissive", MIT.partition("\n\n")[0]
    yield "Apache-2.0", "permissive", APACHE_HEADER
    yield "Apache-2.0", "permissive", APACHE_HEADER.partition("\n\n")[0]
    yield "MPL-2.0", "copyleft", MPL_HEADER
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            for work in ("program", "library"):
                text = _GNU_HEADER_TEMPLATE.format(
                    work=work, name=name, version=version
                )
                yield f"{short_name}-{float(version)}-or-later", "copyleft", text
    prefixes = [
        *_NOTICE_LABELS,
        *(
            f"{subject} {verb}"
            for subject in _NOTICE_SUBJECTS
            for verb in _NOTICE_VERBS
        ),
    ]
    for spdx_id, category, names in _iter_license_names():
        for name in (spdx_id, *names):
            yield from ((spdx_id, category, f"{prefix} {name}") for prefix in prefixes)


def _iter_license_names() -> Iterator[tuple[str, str, list[str]]]:
    yield "MIT", "permissive", ["MIT License"]
    yield "ISC", "permissive", ["ISC License"]
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"]
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"]
    yield "Apache-2.0", "permissive", [
        "Apache License, Version 2.0",
        "Apache 2.0 License",
    ]
    yield "MPL-2.0", "copyleft", ["Mozilla Public License, Version 2.0"]
    yield "Unlicense", "public-domain", []
    yield "CC0-1.0", "public-domain", ["CC0", "CC0 1.0 Universal"]
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            base_id = f"{short_name}-{float(version)}"
            names = [base_id, f"{short_name}v{version}", f"{name}, version {version}"]
            names.append(f"{name} v{float(version)}")
            yield f"{base_id}-only", "copyleft", names
            yield f"{base_id}-or-later", "copyleft", [
                f"{name} or later" for name in names
            ]
    for short_name, name, category in _CREATIVE_COMMONS_LICENSES:
        full_name = f"Creative Commons {name} 4.0"
        yield f"CC-{short_name}-4.0", category, [
            f"{full_name} License",
            f"{full_name} International License",
        ]
        yield f"CC-{short_name}-3.0", category, []
