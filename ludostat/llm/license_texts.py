"""Licence phrases, notices and full texts, with markup for what may vary.

``<<optional>>`` and ``<<end>>`` enclose wording that may be missing.
``<<NAME:LEAST-MOST:PATTERN>>`` stands for so many words that each match the
pattern; the words that it takes fill ``{NAME}`` in the label.  Names of works and
holders may have up to 12 words.
"""

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<work:2-12:.+>> (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions: The above copyright notice and this permission
notice <<optional>>(including the next paragraph)<<end>> shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<holder:2-12:.+>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

_ISC_TERMS = """
Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<holder:1-12:.+>>
DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<holder:1-12:.+>> BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<mark:0-1:1|a>> Redistributions of source code
must retain the above copyright notice, this list of conditions and the following disclaimer.
<<mark:0-1:2|b>> Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""

_BSD_NAMES = """
<<mark:0-1:3|c>> Neither the name of <<holder:1-12:.+>> nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY <<holder:2-12:.+>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<holder:2-12:.+>> BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Pairs of a label and the wording that earns it.
TEMPLATES = [
    ("mit", _MIT_TERMS),
    ("mit", "<<verb:1-1:released|licensed|distributed>> under the MIT License"),
    ("isc", _ISC_TERMS),
    ("bsd-2-clause", _BSD_START + _BSD_END),
    ("bsd-3-clause", _BSD_START + _BSD_NAMES + _BSD_END),
    ("apache-{version}", "Licensed under the Apache License, Version <<version:1-2:[0-9]{1,2}>>"),
    ("gpl-{version}", "licensed under the <<optional>>terms of the<<end>> GNU General Public "
                      "License<<optional>>,<<end>> version <<version:1-1:[0-9]{1,2}>>"),
    ("gpl-{version}-or-later",
     "redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version <<version:1-1:[0-9]{1,2}>> of "
     "the License, or (at your option) any later version"),
    ("cc-by-{terms}-{version}", "licensed under <<optional>>a<<end>> CC BY "
                                "<<terms:1-2:nc|nd|sa>> <<version:1-2:[0-9]{1,2}>>"),
    ("cc-by-{version}", "licensed under <<optional>>a<<end>> CC BY <<version:1-2:[0-9]{1,2}>>"),
]
