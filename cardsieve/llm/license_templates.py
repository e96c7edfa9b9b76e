"""(label, template) pairs for common public licenses and their notices. See ``licenses`` for the markup syntax."""

# Standalone phrases that are flagged wherever they appear.
KEY_PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

_GRANT = """
    <<var;name=grant;match=licen[cs]ed|released|distributed|published|available>> under
    <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>
"""
_LICENSE = "<<var;name=spelling;match=licen[cs]e>>"
_VERSION = r"<<var;name=version;match=v?\d+;words=1-2>>"
_GNU_VERSION = f"""
    <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
    <<beginOptional>>either<<endOptional>> <<beginOptional>>version<<endOptional>> {_VERSION}
    <<beginOptional>>
        <<beginOptional>>of the License,<<endOptional>> or <<beginOptional>>(at your option) any<<endOptional>>
        <<var;name=later;match=later>> <<beginOptional>>version<<endOptional>>
    <<endOptional>>
"""

NOTICES = (
    ("mit", f"{_GRANT} MIT {_LICENSE}"),
    (
        "apache-2.0",
        f"{_GRANT} Apache {_LICENSE}, <<beginOptional>>Version<<endOptional>> 2.0",
    ),
    (
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, <<var;name=word;match=v|version>> 2.0",
    ),
    ("gpl-notice", f"GNU General Public {_LICENSE} {_GNU_VERSION}"),
    (
        "lgpl-notice",
        f"GNU <<var;name=kind;match=lesser|library>> General Public {_LICENSE} {_GNU_VERSION}",
    ),
    ("agpl-notice", f"GNU Affero General Public {_LICENSE} {_GNU_VERSION}"),
    *(
        (f"cc-by-{terms}", f"CC BY-{terms} <<beginOptional>>{_VERSION}<<endOptional>>")
        for terms in ("sa", "nd", "nc", "nc-sa", "nc-nd")
    ),
    (
        "cc0",
        f"{_GRANT} <<beginOptional>>Creative Commons<<endOptional>> CC0 <<beginOptional>>1.0<<endOptional>>",
    ),
    (
        "unlicense",
        "This is free and unencumbered <<var;name=work;words=1-3>> released into the public domain",
    ),
    (
        "copyright",
        r"""Copyright <<beginOptional>><<var;name=sign;match=c|©>><<endOptional>>
        <<var;name=years;match=\d{4};words=1-2>> <<var;name=holder;words=1-12>> All rights reserved""",
    ),
)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this
    <<var;name=work;words=1-6>> (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    <<var;name=holder;words=1-12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE.
"""
_ISC = """
    Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
    in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name=holder;words=1-12>> DISCLAIMS ALL WARRANTIES WITH
    REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    <<var;name=liable;words=1-20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
    OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_BULLET = r"<<var;name=bullet;match=\d|[a-c];words=0-1>>"
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of <<var;name=organization;words=1-12>> nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY <<var;name=holder;words=1-12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL <<var;name=liable;words=1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

LICENSE_TEXTS = (
    ("mit", _MIT),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
)

TEMPLATES = (*KEY_PHRASES, *NOTICES, *LICENSE_TEXTS)
