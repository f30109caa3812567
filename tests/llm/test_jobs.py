"""Every job over landed tables gives a row for each row it read; personal data equals a plain search."""

import hashlib
import re

import pytest

from mergeway.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.line_deduplicated_documents, jobs.document_toxicity, jobs.document_languages, jobs.exact_document_copies, jobs.mixed_documents]
)
def test_a_row_for_each_document(spark, sf0001, job):
    assert job(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_personal_data_equals_a_plain_search(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    for r in jobs.personal_data(spark, sf001).collect():
        found = [f"{k}:{m.start()}:{m.end()}" for k, (p, valid) in PLAIN.items() for m in re.finditer(p, texts[r.doc_id]) if valid(m[0])]
        assert r.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(found) and r.spans.startswith(",".join(found))
