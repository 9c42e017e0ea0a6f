"""Wording of common licenses, with markup (see `licenses`)."""

# Short names, wherever they stand.
NAMES = {
    "gpl": ("gnu general public license",),
    "apache": ("apache license",),
    "cc-by": ("cc by",),
    "mit": ("mit license",),
}

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<any 12>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution.
"""

_BSD_NAMES = """
<<optional>>3.<<end>> Neither the name of <<any 12>> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY <<any 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<any 12>> BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# A notice may begin with either verb; both lead on to the license's name.
_UNDER = ("Licensed under", "Released under", "Distributed under", "Available under", "Published under")


def _notices(name: str) -> tuple[str, ...]:
    return tuple(f"{verb} <<optional>>the terms of<<end>> <<optional>>the<<end>> {name}" for verb in _UNDER)


# Whole licenses, and the notices that put a text under one.
TEMPLATES = {
    "Apache-2.0": (
        *_notices("Apache License<<optional>>,<<end>> <<optional>>Version<<end>> 2.0"),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this <<any 3>> except in
        compliance with the License. You may obtain a copy of the License at <<any 8>> Unless required by applicable law
        or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License."""),
    "BSD-2-Clause": (_BSD_START + _BSD_END,),
    "BSD-3-Clause": (_BSD_START + _BSD_NAMES + _BSD_END,),
    "CC-BY-4.0": _notices("<<optional>>Creative Commons Attribution<<end>> <<optional>>CC BY<<end>> 4.0"),
    "CC-BY-NC-4.0": _notices("CC BY-NC 4.0") + _notices("Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-SA-4.0": _notices("CC BY-SA 4.0") + _notices("Creative Commons Attribution-ShareAlike 4.0"),
    "GPL-2.0": _notices("GNU General Public License<<optional>>,<<end>> <<optional>>version<<end>> 2"),
    "GPL-3.0": (
        *_notices("GNU General Public License<<optional>>,<<end>> <<optional>>version<<end>> 3"),
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
        General Public License for more details."""),
    "ISC": ("""
        Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",),
    "MIT": (
        *_notices("MIT License"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be included
        in all copies or substantial portions of the Software.""" + _WARRANTY),
}
