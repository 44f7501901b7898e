"""Text templates for the names and notices of common licenses, keyed by SPDX identifier."""

from __future__ import annotations

# GNU license abbreviation -> (full name, versions).
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

# Creative Commons license conditions (abbreviation -> full name) and versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# The grants and standard notices of other licenses.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at"
)

# Warranty disclaimers that follow the grants above. Kept separate because a grant may be quoted without one.
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)


def common_templates() -> list[tuple[str, str]]:
    """Return (license id, template text) pairs. A license can have several templates."""
    templates = [
        ("MIT", "the MIT License"),
        ("MIT", "SPDX-License-Identifier: MIT"),
        ("MIT", _MIT),
        ("MIT", f"{_MIT} {_MIT_DISCLAIMER}"),
        ("Apache-2.0", "Apache License, Version 2.0"),
        ("Apache-2.0", "Apache License 2.0"),
        ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        ("Apache-2.0", _APACHE),
        ("BSD-2-Clause", "BSD 2-Clause"),
        ("BSD-2-Clause", _BSD),
        ("BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", "BSD 3-Clause"),
        ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
        ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
        ("ISC", "the ISC License"),
        ("ISC", _ISC),
        ("ISC", f"{_ISC} {_ISC_DISCLAIMER}"),
        ("MPL-2.0", "Mozilla Public License, Version 2.0"),
        ("MPL-2.0", _MOZILLA),
        ("CC0-1.0", "CC0 1.0"),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    for abbreviation, (name, versions) in _GNU_LICENSES.items():
        templates.append((f"LicenseRef-{abbreviation}", name))
        for version in versions:
            variants = (
                f"{name}, version {version}",
                _GNU_NOTICE.format(name=name, version=version),
            )
            templates += [
                (f"{abbreviation}-{float(version)}", variant) for variant in variants
            ]
    for abbreviation, conditions in _CC_LICENSES.items():
        for version in _CC_VERSIONS:
            variants = (
                f"CC {abbreviation} {version}",
                f"Creative Commons {conditions} {version}",
            )
            templates += [
                (f"CC-{abbreviation}-{version}", variant) for variant in variants
            ]
    return templates
