"""Public licence texts, notices and one-line statements, by SPDX identifier.

Longer texts are files of licence_texts, named by their licence.  The full text of
a GNU licence doesn't say whether later versions may be used, so its name has
neither "-only" nor "-or-later".
"""

from importlib.resources import files

#: Names of years and owners are left out.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

#: For GNU licences: what is licensed, the versions allowed, the licence's name.
GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as
published by the Free Software Foundation, {versions}.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} License for more details.
You should have received a copy of the GNU {name} License along with this {work}. If not, see
<https://www.gnu.org/licenses/>.
"""
GNU_LICENCES = [
    ("GPL", "General Public", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public", ["2.1", "3"]),
    ("LGPL", "Library General Public", ["2"]),
    ("AGPL", "Affero General Public", ["3"]),
]

MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

#: Words of one-line statements that don't tell which licence is meant.
FILLERS = frozenset(
    "a been dedicated distributed has in international is license licensed of project public domain released terms unported the this to under version work".split()
)


def _gnu_templates() -> list[tuple[str, str]]:
    """Notices and statements of the GNU licences, for one version and for later ones too."""
    found = []
    for short, name, versions in GNU_LICENCES:
        for v in versions:
            only, later = (f"{short}-{v if '.' in v else v + '.0'}-{end}" for end in ("only", "or-later"))
            for work in ("program", "library"):
                found += [
                    (later, GNU_NOTICE.format(work=work, name=name, versions=f"either version {v} of the License, or (at your option) any later version")),
                    (only, GNU_NOTICE.format(work=work, name=name, versions=f"version {v} of the License")),
                ]
            found += [
                (only, f"This work is licensed under the GNU {name} License, version {v}."),
                (only, f"Released under the GNU {name} License, version {v}."),
                (only, f"Released under the GNU {name} License v{v}."),
                (only, f"Released under the {short} v{v}."),
                (only, f"Released under the {short}v{v}."),
                (later, f"This work is licensed under the GNU {name} License, version {v} or later."),
            ]
    return found


def _creative_commons_templates() -> list[tuple[str, str]]:
    """Statements of the Creative Commons licences, by their short and long names."""
    kinds = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    found = []
    for kind, name in kinds.items():
        found += [
            (f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0."),
            (f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License."),
            (f"CC-{kind}-3.0", f"Licensed under CC {kind} 3.0."),
            (f"CC-{kind}-3.0", f"This work is licensed under a Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} 3.0 Unported License."),
        ]
    return found


FULL_TEXTS = [
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted((files(__package__) / "licence_texts").iterdir(), key=lambda f: f.name)
    if file.name.endswith(".txt")
]

#: (identifier, text) of each template.
TEMPLATES = [
    ("MIT", MIT),
    ("ISC", ISC),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("Apache-2.0", APACHE_NOTICE),
    ("MPL-2.0", MPL_NOTICE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("ISC", "Released under the ISC License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Released under the zlib License."),
    ("Unlicense", "Released under the Unlicense."),
    ("CC0-1.0", "This work has been dedicated to the public domain under CC0 1.0."),
    *_gnu_templates(),
    *_creative_commons_templates(),
    *FULL_TEXTS,
]
