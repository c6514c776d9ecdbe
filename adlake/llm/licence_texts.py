"""Wording of common licences, by SPDX identifier: whole short texts, and the notices that name a licence."""

_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_DEAL = (
    f'{_GRANT} (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, '
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so"
)
_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES '
    "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_REDISTRIBUTE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
_HOLDERS_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_AUTHOR_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

# Licences short enough to be copied whole into files, without title and copyright line.
TEXTS = {
    "MIT": (
        f"{_DEAL}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
        f"copies or substantial portions of the Software. {_AS_IS}"
    ),
    "MIT-0": f"{_DEAL}. {_AS_IS}",
    "BSD-2-Clause": f"{_REDISTRIBUTE} {_HOLDERS_AS_IS}",
    "BSD-3-Clause": f"{_REDISTRIBUTE} {_NO_ENDORSEMENT} {_HOLDERS_AS_IS}",
    "ISC": f"{_ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies. {_AUTHOR_AS_IS}",
    "0BSD": f"{_ANY_PURPOSE}. {_AUTHOR_AS_IS}",
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of "
        "this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in "
        "a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions "
        "must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not be "
        "removed or altered from any source distribution."
    ),
}


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    """Notice, title and header of a GNU licence."""
    return (
        f"Licensed under the GNU {name} Public License, version {version}",
        f"GNU {name} Public License Version {version}, {date}",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
    )


def _creative_commons(*terms: str) -> tuple[str, ...]:
    """Short and long name of a Creative Commons licence, version 4.0."""
    return (f"Licensed under CC BY-{'-'.join(terms)} 4.0", f"Creative Commons BY-{'-'.join(terms)} 4.0 International License")


# Notices, titles and headers that name a licence.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License", "The MIT License"),
    "MIT-0": ("Licensed under the MIT-0 License", "MIT No Attribution License"),
    "BSD-2-Clause": ("Licensed under the 2-Clause BSD License",),
    "BSD-3-Clause": ("Licensed under the 3-Clause BSD License",),
    "ISC": ("Released under the ISC License",),
    "Zlib": ("Released under the zlib License",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library General", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3, 3 November 2008",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "EPL-1.0": ("Eclipse Public License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    "OFL-1.1": ("SIL Open Font License Version 1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": _creative_commons("SA"),
    "CC-BY-ND-4.0": _creative_commons("ND"),
    "CC-BY-NC-4.0": _creative_commons("NC"),
    "CC-BY-NC-SA-4.0": _creative_commons("NC", "SA"),
    "CC-BY-NC-ND-4.0": _creative_commons("NC", "ND"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"),
}

# Abbreviations and other forms of words in licence names, and the words they stand for.
WORD_FORMS = {
    "gpl": "gnu general public license",
    "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license",
    "mpl": "mozilla public license",
    "epl": "eclipse public license",
    "ofl": "open font license",
    "cc": "creative commons",
    "attribution": "by",
    "noncommercial": "nc",
    "noderivatives": "nd",
    "noderivs": "nd",
    "sharealike": "sa",
    "licence": "license",
    "licenced": "licensed",
}

# Words that tell licences apart: a notice only matches a passage with the same ones.
TELLING = frozenset(
    "mit apache bsd isc zlib boost gnu library lesser affero documentation mozilla eclipse font unencumbered creative nc nd sa".split()
)
