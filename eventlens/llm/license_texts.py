"""Wording of common open licences, and of the notices that name them."""

from __future__ import annotations

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_CLOSING = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

TEXTS = {
    "MIT": """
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
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""" + _AS_IS,
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + _AS_IS,
    "BSD-2-Clause": _BSD_OPENING + _BSD_CLOSING,
    "BSD-3-Clause": _BSD_OPENING + _BSD_THIRD + _BSD_CLOSING,
}

# How notices name each licence
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, Version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, Version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, Version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{
        f"CC-{kind}-{version}": [f"CC {kind} {version}"]
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("2.0", "3.0", "4.0")
    },
}

NOTICES = [
    f"{verb} under {article}{{}}"
    for verb in ("Licensed", "Released", "Distributed", "Available") for article in ("", "the ")
]
SUBJECTS = ["", "This work is ", "This software is ", "This project is ", "This file is ", "This text is "]


LICENSE_FILES = ["LICENSE", "the LICENSE file", "the [LICENSE](LICENSE) file", "the LICENSE.md file", "the [LICENSE.md](LICENSE.md) file",
                 "the LICENSE.txt file"]
# What can follow the name of a licence in a notice
ENDINGS = ["", ' (the "License")', ' (the "License"); you may not use this file except in compliance with the License'] + [
    f" - see {file}{purpose}" for file in LICENSE_FILES for purpose in ("", " for details")
]


def identifiers() -> list[tuple[str, str]]:
    """Every licence with the identifiers that source files name it by."""
    known = {*NAMES, *DIGESTS, *TEXTS}
    return [(license, license + suffix) for license in sorted(known)
            for suffix in (("", "-only", "-or-later", "+") if "GPL" in license or "GFDL" in license else ("",))]


def known_wordings() -> list[tuple[str, str]]:
    """Licence and wording, for every whole text and every notice."""
    return [*TEXTS.items()] + [
        (license, subject + notice.format(name) + ending)
        for license, names in NAMES.items() for name in names for notice in NOTICES for subject in SUBJECTS for ending in ENDINGS
    ] + [(license, f"SPDX-License-Identifier: {identifier}") for license, identifier in identifiers()]


# Digests of the canonical words of longer licences: whole, and for some also without what follows their terms
DIGESTS = {
    "Apache-2.0": [
        "eb3febaea38a198a2f7e414a0fc71ba571445737e1305fa4b14eecab3f2bcbca",
        "411624fc6b9071d41d6d636b67532a496ae5de62f758c80c1cc501c8e71fa6af",
        "5ec18d4a694d77ae3abc16d2bb5534983b77a7b2804d734536b79177fa75ccfa",
    ],
    "CC0-1.0": [
        "f75535fb4e31444d2378110b0a3c612e1e0c167e0c3da47458c276d8d1da63fc",
    ],
    "GFDL-1.2": [
        "2bbbe3ce14a4ac560b8869177a31ba55bc013becab7b5de232929251bf608a94",
    ],
    "GFDL-1.3": [
        "c3443334d8bafafea29f2d80d2d300de0483b6edab205cb846fe2a85111c2cdb",
    ],
    "GPL-1.0": [
        "2880228a5def330e703d7a8cc5d177347c7b3f6f2919e4562c4a9102cd7929dd",
        "4bcd677ebf338a769e2913557ebd17d24159e35c3bbce813e0cd5051be9cca85",
        "2ca18734e6575a3ef4a7c6c8cb18313b7a83bfc187050b47212d186a16017475",
    ],
    "GPL-2.0": [
        "375e442d6a038693186183164cfcbb9e1ff138622b00370043c3e59111f85b2d",
        "f805ad5b33f446e53da333e8e4b5c88dd4e3dc0e2d59c46cdb36a04c010e9103",
        "421b4cb0322a98728f90463c4b1cbb2c3fd19eeeb55ec25163970bf10feabfbd",
    ],
    "GPL-3.0": [
        "d07c68ba18947907a110f2e0efc031eeed46ac5199e0b46ea348ae241c12ff67",
        "efeb7267ba317a72bbc66b073591f822b0eba0406993ad73489072c1b5a1e394",
        "5b156372a0c0ff18ac6b0aa0361cd4557877bb5b9093dff55c5fe25be6fcb942",
    ],
    "LGPL-2.0": [
        "467064b51d628eb73216fe2263b23fb69c727d1895463a963dfc5fe89348d77f",
        "ccfcf8dc50802bf0c159068cb78b794826f0c932029a25a5875420aafca3022d",
        "e89b8ca04f7db87ef9051d22a7f393e82b8b656b9559d683fb220c8497371191",
    ],
    "LGPL-2.1": [
        "a3f859cbc963582021808ada5b2fe67a527640065d11c8efbd2ffa26f97b53f1",
        "da36578e5613255b2e2d1bd16903af058d08d833ba7a9731b6f2fc58aa0986c5",
        "f1a79e5268f630b3885be3d7b9945cfbd9c47e50f45984101737609f95dc80f5",
    ],
    "LGPL-3.0": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "06b06f4cb07a20c56ae5759093ad54c364812d1c04667365f0e295d0bd4a5b0d",
    ],
    "MPL-2.0": [
        "f89964885b4672073f7aadb9c51a5af306651aa6f82f77713836765b70d0a24d",
    ],
}
