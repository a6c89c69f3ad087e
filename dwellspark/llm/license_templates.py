"""Wordings by which works declare their licence, by SPDX identifier.

Words between stars name the licence or its version: a text without all of them
does not declare it, however similar the rest is.
"""

from __future__ import annotations

from pathlib import Path

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_2 = """*Redistribution* and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_3 = _BSD_2 + """3. Neither the name of the copyright holder nor the names of its contributors may be used to *endorse* or
promote products derived from this software without specific prior written permission. """
_MIT = """Permission is *hereby* granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, *sublicense*, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so"""
_MIT_REST = """, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without *fee* is hereby
*granted*, provided that the above copyright notice and this permission notice appear in all copies."""

NOTICES = [
    ("Apache-2.0", "Licensed under the *Apache* License, Version *2*.0"),
    ("Apache-2.0", "*Apache* License *2*.0"),
    (
        "Apache-2.0",
        'Licensed under the *Apache* License, Version *2*.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "Licensed under the *BSD* *2* *Clause* License"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", _BSD_2 + _AS_IS),
    ("BSD-3-Clause", "Licensed under the *BSD* *3* *Clause* License"),
    ("BSD-3-Clause", "Use of this source code is governed by a *BSD*-style *license*"),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", _BSD_3 + _AS_IS),
    ("ISC", "Licensed under the *ISC* *License*"),
    ("ISC", _ISC),
    ("MIT", "Released under the *MIT* *License*"),
    ("MIT", "The *MIT* *License*"),
    ("MIT", _MIT),
    ("MIT", _MIT + _MIT_REST),
    ("MPL-1.1", "The contents of this file are subject to the *Mozilla* Public License Version *1*.*1*"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2*.0"),
    ("MPL-2.0", "Licensed under the *Mozilla* Public License, version *2*.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2*.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and *unencumbered* software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under *CC0* 1.0 Universal"),
]

# Identifier, full name and short name, and the versions of each GNU licence.
_GNU = [
    ("GPL", "General Public", "1 2 3"),
    ("LGPL", "*Lesser* General Public", "2.1 3"),
    ("LGPL", "*Library* General Public", "2"),
    ("AGPL", "*Affero* General Public", "3"),
]
for _short, _name, _versions in _GNU:
    _full = f"*GNU* {_name} License"
    _oldest = {"GPL": "1.0", "LGPL": "2.0", "AGPL": "1.0"}[_short]
    # A work that names no version may be used under any.
    NOTICES += [(f"{_short}-{_oldest}-or-later", f"Licensed under the {text}") for text in (_full, f"*{_short}* *license*")]
    for _version in _versions.split():
        _id = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _marked = ".".join(f"*{part}*" for part in _version.split("."))
        _free = f"is free software; you can redistribute it and/or modify it under the terms of the {_full}"
        NOTICES += [
            (f"{_id}-only", f"This work is licensed under the {_full}, version {_marked}"),
            (f"{_id}-only", f"{_full} version {_marked}"),
            (f"{_id}-only", f"Licensed under the *{_short}* version {_marked}"),
            (f"{_id}-only", f"This program {_free} version {_marked} as published by the Free Software Foundation."),
            (f"{_id}-or-later", f"This work is licensed under the {_full}, version {_marked} or any *later* version"),
            (f"{_id}-or-later", f"Licensed under the *{_short}* version {_marked} or *later*"),
            (
                f"{_id}-or-later",
                f"This program {_free} as published by the Free Software Foundation; either version {_marked} of the License, "
                "or (at your option) any *later* version.",
            ),
        ]

for _short, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution *ShareAlike*",
    "BY-ND": "Attribution *NoDerivatives*",
    "BY-NC": "Attribution *NonCommercial*",
    "BY-NC-SA": "Attribution *NonCommercial* *ShareAlike*",
    "BY-NC-ND": "Attribution *NonCommercial* *NoDerivatives*",
}.items():
    _marked = "-".join(f"*{part}*" for part in _short.split("-"))
    for _version in ("3", "4"):
        _area = "International" if _version == "4" else "Unported"
        NOTICES += [
            (f"CC-{_short}-{_version}.0", f"This work is licensed under a *Creative* Commons {_name} *{_version}*.0 {_area} License"),
            (f"CC-{_short}-{_version}.0", f"Licensed under *CC* {_marked} *{_version}*.0"),
        ]
    NOTICES.append(
        (
            f"CC-{_short}-4.0",
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
            f'*Creative* Commons {_name} *4*.0 International Public License ("Public License").',
        )
    )


def license_texts() -> list[tuple[str, str]]:
    """The full texts of the longer licences; the short ones are among the notices."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # The Affero licence is version 3 of the general one under its own name, with one section changed.
    affero = texts["GPL-3.0-only"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return [*texts.items(), ("AGPL-3.0-only", affero)]
