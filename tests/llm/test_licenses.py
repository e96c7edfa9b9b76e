"""Test that license templates match exactly the text they specify."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsieve.llm.license_templates import LICENSE_TEXTS
from cardsieve.llm.licenses import Automaton, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, plain_words
from tests.support.plans import count_shuffles
from tests.support.tables import in_order


def matches(template, text):
    words = plain_words(text)
    return list(Automaton(template).matches(words, b" %b " % b" ".join(words)))


@given(st.text("abc1", max_size=14))
def test_automaton_finds_same_longest_matches_as_regex(letters):
    template = r"""<<beginOptional>>c<<endOptional>> a <<var;name=n;match=\d;words=0-2>>
        <<beginOptional>>a <<beginOptional>>c<<endOptional>><<endOptional>> b <<var;name=any;words=0-1>>"""
    expected, start = [], 0
    while start < len(letters):
        ends = [
            end
            for end in range(len(letters) + 1)
            if re.fullmatch(r"c?a\d{0,2}(ac?)?b.?", letters[start:end])
        ]
        expected += [(start, max(ends))] if ends else []
        start = max(ends, default=start + 1)
    assert [match[:2] for match in matches(template, " ".join(letters))] == expected


def test_variables_are_captured_and_required_words_must_match():
    template = r"Copyright <<var;name=year;match=\d{4}>> <<var;name=holder;words=1-3>>. All rights reserved"
    assert matches(
        template, "// COPYRIGHT 2020, Acme Ltd.\n// All rights reserved."
    ) == [(0, 7, {"year": "2020", "holder": "acme ltd"})]
    for invalid in (
        "20 Acme. All rights",
        "2020. All rights",
        "2020 A B C D. All rights",
        "2020 Acme. Some rights",
    ):
        assert matches(template, f"Copyright {invalid} reserved") == []


@pytest.mark.parametrize(
    "template",
    ["", "<<beginOptional>>a", "a<<endOptional>>", "a <<bold>>", "<<var;name=x>>"],
)
def test_invalid_template_is_rejected(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_scan_labels_notices_and_full_licenses(spark):
    def render_template(template):
        return re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", " a ", template))

    mit_text = render_template(dict(LICENSE_TEXTS)["mit"])
    expected = {
        render_template(template): [label] for label, template in LICENSE_TEXTS
    } | {
        mit_text.replace("sublicense", "lend"): [],
        "Released under the MIT License.": ["mit"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "the GNU Lesser General Public License v2.1 or later": ["lgpl-notice", "gpl"],
        "cc by cc by, acc by, cc bye": ["cc-by", "cc-by"],
        "She studied at MIT. License plates were her subject.": [],
    }
    scanned_df = scan_licenses(documents(spark, expected))
    assert in_order(scanned_df, "doc_id", "matches.label") == list(expected.values())
    assert count_shuffles(scanned_df) == 0


def test_edge_case_and_very_long_texts_are_fully_scanned(spark):
    texts = [*EDGE_CASE_TEXTS, "all rights " * 150_000 + "reserved"]
    counts = in_order(
        scan_licenses(documents(spark, texts)),
        "doc_id",
        "n_words",
        "n_license_words",
        "matches.start",
    )
    assert counts == [(len(plain_words(text)), 0, []) for text in EDGE_CASE_TEXTS] + [
        (300_001, 3, [299_998])
    ]


# The copyright holder in these licenses is fictional.
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND ACME LTD DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL ACME LTD BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY ACME LTD "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL ACME LTD OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Acme Ltd nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
FULL_LICENSE_TEXTS = {
    "isc": ISC,
    "bsd-2-clause": BSD.format(""),
    "bsd-3-clause": BSD.format(NON_ENDORSEMENT_CLAUSE),
}


@pytest.mark.parametrize("label", FULL_LICENSE_TEXTS)
def test_license_match_requires_full_disclaimer(label):
    template = dict(LICENSE_TEXTS)[label]
    full_text = FULL_LICENSE_TEXTS[label]
    assert [match[:2] for match in matches(template, full_text)] == [
        (0, len(plain_words(full_text)))
    ]
    assert matches(template, full_text.partition("IN NO EVENT")[0]) == []
    assert matches(template, full_text.replace("IN NO EVENT", "IN ANY EVENT")) == []
