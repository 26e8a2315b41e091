"""Texts of common licences and the one-line notices that name a licence."""

import re
from importlib.resources import files

_PERMISSION_NOTICE = """\
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_BSD_CLAUSES = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_WARRANTY = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_WARRANTY = """\
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

MIT_BODY = f"""\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
{_PERMISSION_NOTICE}\
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

BSD_2_BODY = _BSD_CLAUSES + _BSD_WARRANTY

BSD_3_BODY = f"""\
{_BSD_CLAUSES}\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
{_BSD_WARRANTY}"""

ISC_BODY = f"""\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}"""

ZERO_BSD_BODY = f"""\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
{_ISC_WARRANTY}"""

#: Where the Free Software Foundation was or is to be reached, as its licences say.
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
              "675 Mass Ave, Cambridge, MA 02139, USA"]


def _forms(text: str) -> set[str]:
    """The forms in which a licence is handed on: with or without the advice on its use that follows the
    terms, with the line for the owner's name filled in or not, and with older addresses."""
    terms = re.match(r".*?END OF TERMS AND CONDITIONS", text, re.DOTALL)
    forms = {text, terms[0], terms[0].removesuffix("END OF TERMS AND CONDITIONS")} if terms else {text}
    forms |= {re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", form) for form in forms}
    forms |= {_ADDRESS.sub(address, form) for form in forms for address in _ADDRESSES}
    return forms | {form.replace("https://", "http://") for form in forms}


def _long_licences() -> list[tuple[str, str]]:
    """The licences in ``licence_data``, whose files are named by them."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("licence_data").iterdir()
             if f.name.endswith(".txt")]
    return [(name, form) for name, text in sorted(texts) for form in sorted(_forms(text))]


#: Whole licences as (licence, text), with and without the title line that often heads them.
LICENCES = [
    *_long_licences(),
    ("MIT", MIT_BODY), ("MIT", "MIT License\n" + MIT_BODY), ("MIT", "The MIT License\n" + MIT_BODY),
    ("MIT", "The MIT License (MIT)\n" + MIT_BODY),
    ("BSD-2-Clause", BSD_2_BODY), ("BSD-2-Clause", "BSD 2-Clause License\n" + BSD_2_BODY),
    ("BSD-3-Clause", BSD_3_BODY), ("BSD-3-Clause", "BSD 3-Clause License\n" + BSD_3_BODY),
    ("ISC", ISC_BODY), ("ISC", "ISC License\n" + ISC_BODY),
    ("0BSD", ZERO_BSD_BODY), ("0BSD", "Zero-Clause BSD\n" + ZERO_BSD_BODY),
]

#: What may stand between a licence's name and its version.
_TO_VERSION = r"(?: public)?(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"


def _versions(licence: str, names: str, versions: list[str]) -> list[tuple[str, str]]:
    """A pattern for each version of a licence, and one for its name without any."""
    known = [(f"{licence}-{v}", rf"\b(?:{names}){_TO_VERSION}{_number(v)}|\bversion {_number(v)}(?: or later)? of the (?:gnu )?(?:{names})\b")
             for v in versions]
    return [*known, (licence, rf"(?<!\bversion [0-9 ]{{1,4}}(?: or later)? of the (?:gnu )?)\b(?:{names})\b(?!{_TO_VERSION}[0-9])")]


def _number(version: str) -> str:
    """The version as words have it: "2 1", or "2" and "2 0" alike."""
    major, minor = version.split(".")
    return rf"{major}(?: 0)?\b(?! [1-9]\b)" if minor == "0" else rf"{major} {minor}\b"


def _named(names: str) -> str:
    """A name that is also a common word or number counts only next to the word licence or under."""
    return rf"\b(?:{names}) li(?:cense|zenz)|\b(?:license|identifier|under|under the|and|or) (?:{names})\b"


_CC = r"(?:cc|creative commons) "
_CC_TERMS = {"BY": "(?:by|attribution)", "BY-SA": "(?:by|attribution) (?:sa|share ?alike)", "BY-ND": "(?:by|attribution) (?:nd|no ?deriv[a-z]*)",
             "BY-NC": "(?:by|attribution) (?:nc|non ?commercial)",
             "BY-NC-SA": "(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)",
             "BY-NC-ND": "(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv[a-z]*)"}

#: Lower-case lines that speak of a licence.
SPEAKS = r"li[cz]en[csz]|\b(released|distributed|available|published|provided|covered|shared) under\b|\bterms of\b"

#: Names and SPDX identifiers of licences as (licence, pattern), for lines in canonical words.
NOTICES = [
    ("MIT", _named("mit|expat")), ("ISC", _named("isc")), ("0BSD", r"\b0bsd\b|\bzero clause bsd\b"), ("Zlib", _named("zlib")),
    ("BSD-2-Clause", r"\bbsd 2 clause\b|\b(?:2|two) clause bsd\b|\bsimplified bsd\b"),
    ("BSD-3-Clause", r"\bbsd 3 clause\b|\b(?:3|three) clause bsd\b|\b(?:new|modified|revised) bsd\b"),
    ("Unlicense", r"\b(?:the|identifier) unlicense\b"), ("BSL-1.0", r"\bbsl 1 0\b|\bboost software license\b"),
    ("CC0-1.0", r"\bcc0\b|\bcreative commons zero\b"),
    *_versions("Apache", "apache", ["1.1", "2.0"]),
    *_versions("GPL", r"gpl|(?<!lesser |library |affero )general public license", ["1.0", "2.0", "3.0"]),
    *_versions("LGPL", "lgpl|(?:lesser|library) general public license", ["2.0", "2.1", "3.0"]),
    *_versions("AGPL", "agpl|affero general public license", ["3.0"]),
    *_versions("GFDL", "gfdl|gnu free documentation license", ["1.1", "1.2", "1.3"]),
    *_versions("MPL", "mpl|mozilla public license", ["1.1", "2.0"]),
    *_versions("EPL", "epl|eclipse public license", ["1.0", "2.0"]),
    *((f"CC-{terms}-{v}", rf"\b{_CC}{words}(?: international| unported| license)*(?: version)? ?v?{_number(v)}")
      for terms, words in _CC_TERMS.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")),
]
