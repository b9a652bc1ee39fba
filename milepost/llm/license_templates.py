"""Templates for common license texts and notices, identified by SPDX id where one exists.

Double braces mark required phrases that distinguish a license from similar ones. A match must contain all of them.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# License names as they appear in short notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU {{Affero General Public License}}, version {{3}}"],
    "Apache-2.0": [
        "the {{Apache License}}, Version {{2.0}}",
        "the {{Apache 2.0}} License",
    ],
    "BSD-2-Clause": ["the {{BSD 2-Clause}} License"],
    "BSD-3-Clause": ["the {{BSD 3-Clause}} License"],
    "CC-BY-4.0": [
        "{{CC BY 4.0}}",
        "a Creative {{Commons Attribution 4.0}} International License",
    ],
    "CC-BY-NC-4.0": [
        "{{CC BY-NC 4.0}}",
        "a Creative {{Commons Attribution-NonCommercial 4.0}} International License",
    ],
    "CC-BY-NC-ND-4.0": ["{{CC BY-NC-ND 4.0}}"],
    "CC-BY-NC-SA-4.0": ["{{CC BY-NC-SA 4.0}}"],
    "CC-BY-ND-4.0": ["{{CC BY-ND 4.0}}"],
    "CC-BY-SA-4.0": [
        "{{CC BY-SA 4.0}}",
        "a Creative {{Commons Attribution-ShareAlike 4.0}} International License",
    ],
    "CC0-1.0": ["{{CC0 1.0}}"],
    "GPL-2.0": ["the {{GNU General Public License}}, version {{2}}"],
    "GPL-3.0": ["the {{GNU General Public License}}, version {{3}}"],
    "ISC": ["the {{ISC License}}"],
    "LGPL-2.1": ["the GNU {{Lesser General Public License}}, version {{2.1}}"],
    "LGPL-3.0": ["the GNU {{Lesser General Public License}}, version {{3}}"],
    "MIT": ["the {{MIT License}}"],
    "MPL-2.0": ["the {{Mozilla Public License}}, version {{2.0}}"],
}
# Phrases that precede the license name in a short notice.
NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{{%(name)s}} as published by the Free Software Foundation, either {{version %(version)s}} of the License, or (at your
option) any later version."""
GNU_LICENSES = {
    "AGPL-3.0": {"name": "GNU Affero General Public License", "version": "3"},
    "GPL-2.0": {"name": "GNU General Public License", "version": "2"},
    "GPL-3.0": {"name": "GNU General Public License", "version": "3"},
    "LGPL-2.1": {"name": "GNU Lesser General Public License", "version": "2.1"},
    "LGPL-3.0": {"name": "GNU Lesser General Public License", "version": "3"},
}

APACHE_NOTICE = """Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

MIT_TEXT = """Permission is hereby granted, {{free of charge}}, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software {{without restriction}}, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose {{with or without fee}}
is hereby granted, provided that the above copyright notice and this {{permission notice appear}} in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """{{Redistribution and use}} in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD_CONDITION = """Neither the name of the copyright holder nor the names of its contributors may be used to
{{endorse or promote}} products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

UNLICENSE_GRANT = """This is free and {{unencumbered software}} released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *(
        Template(key, f"{prefix} {name}")
        for key, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(Template(key, GNU_NOTICE % params) for key, params in GNU_LICENSES.items()),
    Template("Apache-2.0", APACHE_NOTICE),
    Template("MPL-2.0", MPL_NOTICE),
    Template("MIT", MIT_TEXT),
    Template("ISC", ISC_TEXT),
    Template("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_THIRD_CONDITION} {BSD_DISCLAIMER}"
    ),
    Template("Unlicense", UNLICENSE_GRANT),
    Template("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}"),
)
