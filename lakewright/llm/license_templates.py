"""Templates for detecting common licenses: standard texts, headers, titles and short notices."""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """One text variant of a license. `license` is the SPDX identifier where one exists."""

    license: str
    family: str
    text: str


# Maps each license identifier to (family, *aliases).
LICENSE_NAMES = {
    "CC0-1.0": ("public-domain", "Creative Commons Zero v1.0 Universal"),
    "Unlicense": ("public-domain",),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "Zlib": ("permissive", "zlib License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "MPL-2.0": ("copyleft", "Mozilla Public License, Version 2.0"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License."""

APACHE_CONTRIBUTED_HEADER = """The ASF licenses this file to You under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

STANDARD_TEXTS = (
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_DISCLAIMER}"),
    ("BSD-2-Clause", BSD_GRANT),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}"),
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}"),
    ("ISC", ISC_GRANT),
    ("Zlib", ZLIB_GRANT),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", f"{APACHE_HEADER} {APACHE_DISCLAIMER}"),
    ("Apache-2.0", APACHE_CONTRIBUTED_HEADER),
    ("MPL-2.0", MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("GPL-2.0", GNU_HEADER.format("program", "General", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
)


def _build_notices(identifier: str, aliases: list[str]) -> list[str]:
    phrases = [identifier, *(f"the {name}" for name in [identifier, *aliases])]
    notices = [f"{prefix} {phrase}" for prefix in NOTICE_OPENINGS for phrase in phrases]
    return [f"SPDX-License-Identifier: {identifier}", *notices]


TEMPLATES = (
    *(Template(name, LICENSE_NAMES[name][0], text) for name, text in STANDARD_TEXTS),
    *(
        Template(name, family, notice)
        for name, (family, *aliases) in LICENSE_NAMES.items()
        for notice in _build_notices(name, aliases)
    ),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
