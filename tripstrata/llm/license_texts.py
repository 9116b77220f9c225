"""Templates for the published text of common licenses and license notices, keyed by lowercase SPDX identifier."""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="choice";match="{"|".join(phrases)}">>'


_NAME = '<<var;name="name";match=".+">>'
_COPYRIGHT = _optional(f"Copyright {_NAME}")
_BULLET = _optional(_one_of("1", "2", "3", "a", "b", "c"))
_VERSION = _optional(_one_of("version", "v"))

_MIT = f"""{_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be included in
all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN
NO EVENT SHALL {_NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_NAME} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_NAME} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL {_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""


def _gnu_template(variant: str, version: str) -> str:
    """Build a template that matches a versioned GNU license, as a short mention or in the recommended notice."""
    version_forms = [
        version.replace(".", " "),
        version.removesuffix(".0").replace(".", " "),
    ]
    return f"""GNU {variant} General Public License {_optional("as published by the Free Software Foundation")},
    {_optional("either")} {_VERSION} {_one_of(*version_forms, *(f"v{form}" for form in version_forms))}
    {_optional("of the License, or (at your option) any later version")}"""


def _creative_commons_template(code: str, name: str) -> str:
    """Build a template that matches a Creative Commons 4.0 license by code or full name."""
    return f"{_one_of(f'CC {code}', f'Creative Commons {name}')} 4.0 {_optional('International')}"


LICENSE_TEMPLATES = {
    "agpl-3.0": _gnu_template("Affero", "3.0"),
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": f"""{_optional("Licensed under the")} Apache License, {_VERSION} 2.0
        {_optional('(the "License"); you may not use this file except in compliance with the License.')}""",
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "cc-by-4.0": _creative_commons_template("BY", "Attribution"),
    "cc-by-nc-4.0": _creative_commons_template("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd-4.0": _creative_commons_template(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa-4.0": _creative_commons_template(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd-4.0": _creative_commons_template("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa-4.0": _creative_commons_template("BY-SA", "Attribution-ShareAlike"),
    "cc0-1.0": f"CC0 1.0 {_optional('Universal')}",
    "gpl-2.0": _gnu_template("", "2.0"),
    "gpl-3.0": _gnu_template("", "3.0"),
    "isc": _ISC,
    "lgpl-2.1": _gnu_template("Lesser", "2.1"),
    "lgpl-3.0": _gnu_template("Lesser", "3.0"),
    "mit-text": _MIT,
    "mpl-2.0": f"""{_optional("This Source Code Form is subject to the terms of the")}
        Mozilla Public License, {_VERSION} 2.0""",
}
