"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text, header or notice. A match must include all of the ``required`` words."""

    license: str
    name: str
    text: str
    required: str = ""


# One-line notices are generated from every combination of prefix and license name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
# Words a notice may omit from a license name; all others are needed to distinguish licenses.
OPTIONAL_WORDS = {"the", "license", "license,", "version", "gnu", "international"}
GNU_VERSIONS = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
CC_LICENSE_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_LICENSE_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
OTHER_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, Version 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
)

# Standard license texts and file headers, as published for reuse by the license stewards.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
"""
UNLICENSE_HEADER = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""


def _list_license_names() -> list[tuple[str, str]]:
    names = list(OTHER_LICENSE_NAMES)
    for spdx_id, variant, version in GNU_VERSIONS:
        names.append((spdx_id, f"the GNU {variant} Public License, version {version}"))
    for variant in CC_LICENSE_VARIANTS:
        full_name = "-".join(CC_LICENSE_TERMS[term] for term in variant.split("-"))
        names.append((f"CC-{variant}-3.0", f"CC {variant} 3.0"))
        names.append((f"CC-{variant}-4.0", f"CC {variant} 4.0"))
        names.append(
            (
                f"CC-{variant}-4.0",
                f"Creative Commons {full_name} 4.0 International License",
            )
        )
    return names


def _build_notice_template(spdx_id: str, prefix: str, name: str) -> Template:
    required_words = " ".join(
        word for word in name.split() if word.lower() not in OPTIONAL_WORDS
    )
    return Template(spdx_id, "notice", f"{prefix} {name}", f"under {required_words}")


STANDARD_TEMPLATES = (
    Template("MIT", "text", MIT_TEXT),
    Template("ISC", "text", ISC_TEXT),
    Template("BSD-2-Clause", "text", BSD_CONDITIONS + BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause",
        "text",
        BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
        "endorse",
    ),
    Template("Apache-2.0", "header", APACHE_HEADER, "Apache"),
    Template("MPL-2.0", "header", MOZILLA_HEADER, "Mozilla"),
    Template("Unlicense", "header", UNLICENSE_HEADER, "unencumbered"),
    *(
        Template(
            spdx_id,
            "header",
            GNU_HEADER.format(kind=variant, version=version),
            f"{variant} {version}",
        )
        for spdx_id, variant, version in GNU_VERSIONS
    ),
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
    *(
        _build_notice_template(spdx_id, prefix, name)
        for spdx_id, name in _list_license_names()
        for prefix in NOTICE_PREFIXES
    ),
)
