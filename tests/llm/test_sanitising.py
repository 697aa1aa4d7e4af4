"""Tests for PII detection (against Python regexes) and redaction. All PII here is fictitious."""

import random
import re
from hashlib import sha256

from depcensus.llm import queries
from depcensus.llm.sanitising import sanitise
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, write_data_folder, prose


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


def is_address(text):
    return all(float(octet) <= 255 for octet in text.split("."))


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(
            pattern, text if re.search("[@0-9]", text or "") else ""
        )
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        *" .-+@_(🙂é\n0",
        "a",
        "b.c",
        "256",
        "007",
        "x@y.org",
        "1.2.3.4",
        "+1 (555) 010-0199",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1" * 8_000,
        "1 " * 8_000,
        "a@b" + ".c" * 8_000,
    ]
    texts += [" ".join(f"🙂 user{n}@example.org" for n in range(700))]
    rows = collect_by_id(
        queries.personal_data(spark, write_data_folder(tmp_path, texts))
    )
    for doc_id, text in enumerate(texts):
        spans = find_reference_spans(text)
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        assert rows[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert rows[doc_id].spans.startswith(",".join(spans))


def test_redacts_identifying_terms_and_preserves_clean_texts(
    documents, nothing_is_small
):
    def make_messages(first, last, email):
        verbs = "call write visit thank".split()
        return [
            f"Please {verb} {first} {last} at {email} today. {last} waits."
            for verb in verbs
        ]

    # Many corpus words share a prefix with the first name, but none with the last name.
    pii_texts = make_messages("Plinia", "Zyxwold", "pz@example.org")
    cases = [
        *zip(pii_texts, make_messages("pl…", "[REDACTED]", "[EMAIL]"), strict=True),
        # In this corpus, even "wrote", "to", "from" and "on" co-occur with only one address.
        *[("Quorble wrote to q@example.org", "qu… [REDACTED] to… [EMAIL]")] * 4,
        (
            "🙂 4111111111111111 10.0.0.1, +1 555 010 0199.",
            "🙂 [JOINED_CARD] [IP], [PHONE].",
        ),
        ("from 1.2.3.4@example.org on", "[REDACTED] [IP][EMAIL] on…"),
        *((text, text) for text in EDGE_CASE_TEXTS),
        *(
            (f"Please wait at home today, one waits. {prose(n, 5)}",) * 2
            for n in range(100)
        ),
    ]
    doc_ids = [None, 1, *range(1, len(cases) - 1)]
    rows, expected = (
        list(zip(doc_ids, texts, strict=True)) for texts in zip(*cases, strict=True)
    )
    docs_df = documents(rows)
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert collect_multiset(sanitised_df, "doc_id", "text") == to_multiset(expected)


def sanitise_with_corpus(documents, texts, common_words):
    background_texts = [f"{common_words} {prose(seed, 5)}" for seed in range(200)]
    rows = collect_by_id(sanitise(documents(list(enumerate(texts + background_texts)))))
    results = [rows[doc_id].text for doc_id in range(len(rows))]
    assert results[len(texts) :] == background_texts
    return results[: len(texts)]


def test_associates_names_with_every_identifier_in_document(documents):
    def make_messages(distant_name, mostly_distant_name, phone_owner, emails, phone):
        first_email, second_email, *unique_emails = emails
        return [
            *(
                f"Dear {distant_name}, {'and so on ' * n}{first_email}"
                for n in range(5, 8)
            ),
            *(
                f"Dear {mostly_distant_name}, {'and so on ' * n}{second_email}"
                for n in range(10)
            ),
            *(f"Dear {phone_owner}, {email}, {phone}" for email in unique_emails),
        ]

    emails = [f"{n}@example.org" for n in range(5)]
    texts = make_messages("Zyxwold", "Vrexley", "Wumbert", emails, "+1 555 010 0199")
    expected = make_messages(*["[REDACTED]"] * 3, ["[EMAIL]"] * 5, "[PHONE]")
    assert sanitise_with_corpus(documents, texts, "Dear and so on") == expected


def test_redacts_rare_names_and_names_in_repeated_signature(documents):
    def make_messages(name_seen_once, name_seen_twice, signer, emails):
        signature = f"{'and so on ' * 3}{signer} {emails[2]}"
        return [
            f"Dear {name_seen_once} {emails[0]}",
            *(
                f"Dear {name_seen_twice} {emails[1]} {suffix}"
                for suffix in ("and so", "so on")
            ),
            *(f"{'Dear ' * n}{signature}" for n in range(20)),
        ]

    texts = make_messages(
        "Zyxwold", "Vrexley", "Wumbert", [f"{n}@example.org" for n in range(3)]
    )
    expected = make_messages(*["[REDACTED]"] * 3, ["[EMAIL]"] * 3)
    assert sanitise_with_corpus(documents, texts, "Dear and so on") == expected
