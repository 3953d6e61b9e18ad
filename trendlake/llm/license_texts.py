"""Notices, file headers and licence texts by which licences are recognised, each under its SPDX name.

Families whose members differ in a name or version are built from one wording.
"""

from __future__ import annotations

RESERVED = "all rights reserved"

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction"""
MIT_TERMS = MIT_GRANT + """, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."

ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
MPL_OLD_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed
under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the
specific language governing rights and limitations under the License."""

GNU_TERMS = """{this} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
GNU_WARRANTY = """{this} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
GNU_COPY = "You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""

# Name, version and date of the GNU licences.
GNU = {
    "GPL-2.0": ("General Public License", "2", "June 1991"), "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"), "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"), "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
# What Creative Commons licences ask for beside attribution.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Licences known by a plain name, as notices give it.
NAMED = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"], "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"], "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"], "BSL-1.0": ["Boost Software License, Version 1.0"], "Zlib": ["zlib License"],
}


def licence_texts() -> dict[str, list[str]]:
    """The texts that state each licence."""
    texts = {
        "MIT": [MIT_GRANT, MIT_TERMS, f"{MIT_TERMS} {MIT_NOTICE}", f"{MIT_TERMS} {MIT_NOTICE} {WARRANTY}"],
        "ISC": [ISC_TERMS, f"{ISC_TERMS} {ISC_WARRANTY}"],
        "BSD-2-Clause": [f"{BSD_START} {BSD_WARRANTY}"],
        "BSD-3-Clause": [BSD_NAMES, f"{BSD_START} {BSD_NAMES} {BSD_WARRANTY}"],
        "Apache-2.0": [APACHE_HEADER, "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
        "MPL-1.1": [MPL_OLD_HEADER], "MPL-2.0": [MPL_HEADER],
        "Unlicense": [UNLICENSE, "This is free and unencumbered software released into the public domain."],
        "CC0-1.0": ["CC0 1.0 Universal", "Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
        RESERVED: ["All rights reserved."],
    }
    named = {licence: list(names) for licence, names in NAMED.items()}
    for licence, (name, version, date) in GNU.items():
        named[licence] = [f"GNU {name}, version {version}", f"GNU {name} v{version}"]
        texts[licence] = [f"GNU {name} Version {version}, {date}"]
        for this in ("This program", "This library"):
            parts = [part.format(this=this, name=name, version=version) for part in (GNU_TERMS, GNU_WARRANTY, GNU_COPY)]
            texts[licence] += [parts[0], " ".join(parts)]
        texts[licence] += [f"SPDX-License-Identifier: {licence}-only", f"SPDX-License-Identifier: {licence}-or-later"]
    for short, name in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            scope = "International" if version == "4.0" else "Unported"
            licence, full = f"CC-{short}-{version}", f"Creative Commons {name} {version}"
            named[licence] = [f"CC {short} {version}", full]
            texts[licence] = [f"{full} {scope} License", f"This work is licensed under a {full} {scope} License."]
    for licence, names in named.items():
        texts.setdefault(licence, []).append(f"SPDX-License-Identifier: {licence}")
        for name in names:
            texts[licence] += [name, f"Licensed under the {name}.", f"Released under the {name}.", f"This work is licensed under the {name}.",
                               f"This file is subject to the terms of the {name}."]
    return texts
