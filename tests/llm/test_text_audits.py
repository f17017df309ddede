"""Personal data, token alignment and source divergences against plain Python, on rows that each test makes up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayfarer.llm import alignment, divergence, personal
from wayfarer.llm.tokens import tokenizer_file
from wayfarer.session import run_folder

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, spans STRING, n BIGINT, term STRING, value STRING, links STRING"


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns that the operators use themselves."""
    return spark.createDataFrame([(*row, "own", None, "own", "own", None) for row in rows], DOCS).repartition(3)


def mixed(rng, pieces, n):
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, n)))


# Personal data -----------------------------------------------------------------------------------

def plain_spans(text):
    """The spans of the four plain kinds, each by one pattern over the whole text."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) < 256 for n in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19
              and sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(d[::-1])) % 10 == 0]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_anchors_find_what_whole_text_patterns_find():
    rng = random.Random(4)
    found = 0
    for pieces in ["ab.@-_é", "0123456789 -", "012.", "+01 ().-", "a@.b0+-%", "0 -", "+1234567890 ", "@.", "1.a@İ"] * 2000:
        text = mixed(rng, pieces, 40)
        want = plain_spans(text)
        assert [s for s in personal.personal_spans(text) if s[0] in personal.PLAIN_KINDS] == want, text
        found += len(want)
    assert found > 1000


# Made-up identifiers; the IBAN is the published example of its format.
ANNOUNCED = [("IBAN: DE89 3704 0044 0532 0130 00 BIC", ("iban", "DE89 3704 0044 0532 0130 00")),
             ("iban DE88 3704 0044 0532 0130 00", None), ("SSN 123-45-6789.", ("ssn", "123-45-6789")), ("SSN 000-45-6789", None),
             ("Account number: 1234 5678 90", ("account", "1234 5678 90")), ("on account of 3 things", None),
             ("İİ Kontonummer 99887766", ("account", "99887766")), ("ftp://joe:pw@host.example/x", ("login", "joe:pw")),
             ("http://host.example/a@b", None)]


@pytest.mark.parametrize("text, want", ANNOUNCED)
def test_cues_announce_identifiers(text, want):
    found = [(kind, text[a:b]) for kind, a, b in personal.personal_spans(text) if kind not in personal.PLAIN_KINDS]
    assert found == ([want] if want else [])


def test_personal_data_of_documents(spark):
    texts = [None, "", "no data", "mail joe@mail.example, or +1 (555) 010-9999", "x" * 300_000 + " a@b.example", "@" * 50_000, "1 " * 50_000]
    docs = table(spark, [*((i, t, None, None) for i, t in enumerate(texts)), (3, texts[3], None, None), (None, "a@b.example", "", "")])
    found = personal.find_personal_data(docs).collect()
    assert len(found) == 9
    for row in found:
        assert [tuple(s) for s in row.spans] == personal.personal_spans(row.text)
    masked = {row.doc_id: row.text for row in personal.mask_personal_data(docs).collect()}
    assert masked[3] == "mail [email], or [phone]" and masked[0] is None and masked[2] == "no data"
    assert personal.find_personal_data(table(spark, [])).count() == 0

    folder = run_folder(spark, "personal")
    docs.write.parquet(f"{folder}/documents.parquet")
    for row in personal.document_personal_data(spark, folder).where("doc_id IS NOT NULL").collect():
        spans = [":".join(map(str, s)) for s in personal.personal_spans(texts[row.doc_id])]
        assert row.spans == ",".join(spans) and row.n_email == sum(s.startswith("email") for s in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()  # these texts hold plain kinds only


# Token alignment ---------------------------------------------------------------------------------

def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = (rng.random(size) < 0.3 for size in ((4, 6), (6, 5)))
        rows = [alignment.Csr(np.cumsum([0, *m.sum(1)]), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
        dense = np.zeros((4, 5), int)
        i, j, n = alignment.product(*rows)
        dense[i, j] = n
        assert (dense == a.astype(int) @ b.astype(int)).all()
        back = alignment.transpose(alignment.transpose(rows[0]))
        assert (back.starts == rows[0].starts).all() and (back.columns == rows[0].columns).all()


def plain_alignment(text, a, b):
    """Numbers of tokens and the groups of one text, encoded whole, and the id pairs that end together."""
    if not text:
        return (0, 0, ""), []
    ids = a[0].encode(" " + text, add_special_tokens=False).ids, b[0].encode(text)
    raw, ends = (" " + text).encode(), []
    for pieces, own in zip((a[1], b[1]), ids):
        if b"".join(pieces[i] for i in own) != raw:
            return (0, 0, ""), []
        ends.append(np.cumsum([len(pieces[i]) for i in own]).tolist())
    groups, links, at = [], [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(cut) + 1 for e in ends]
        groups.append("|".join(",".join(map(str, own[i:j])) for own, i, j in zip(ids, at, to)))
        links.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
        at = to
    return (len(ids[0]), len(ids[1]), ";".join(groups)), links


def test_alignment_of_documents(spark):
    paths = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    pieces = [alignment.ByteTokens(paths[0]).pieces, alignment.PieceTokens(paths[1]).pieces]
    rng = random.Random(6)
    odd = ["a", " b", "the", "  ", "\n", " \n", "\t", "É", "İ", "▁", "日本", "😀", "12", "'s", "<s>", "<|endoftext|>", "<0x41>", ".", "!!",
           "\0", "\r", "　", "ß", " Word", " and", "\x1c", "́", "﻿", "\x85", " "]
    texts = [None, "", " ", "a ", "one two one", "x" * 5000, "word " * 30_000, *(mixed(rng, odd, 14) for _ in range(1500))]
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    aligned = alignment.align_tokens(docs, *paths).cache()
    want = {i: plain_alignment(t, (a, pieces[0]), (b, pieces[1])) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_a, r.n_b, r.groups or "") for r in aligned.collect()} == {i: w[0] for i, w in want.items()}

    count = Counter(link for _, links in want.values() for link in links)
    highest = defaultdict(int)
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    for r in alignment.score_links(aligned, alignment.linkable_pairs(*pieces)).collect():
        links = want[r.doc_id][1]
        assert (r.n_links, r.n_groups) == (len(links), len(links))
        assert (r.n_best, r.count_sum) == (sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links))
    assert alignment.align_tokens(table(spark, []), *paths).count() == 0


# Source divergences ------------------------------------------------------------------------------

def plain_audit(rows, top):
    """The audit from dense tables of all sources and words."""
    words, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        words[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(counts):
            return {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}

        own = {source: counts for (group, source), counts in words.items() if group == lang}
        p, q = {source: shares(counts) for source, counts in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            pairs = {o: sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in own if o != source}
            terms = {t: (p[source][t] - q[t]) ** 2 // q[t] for t in kept if own[source][t] and p[source][t] > q[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                out |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("group_block, term_block, counted", [(32, 8192, 400_000), (2, 7, 20)])
def test_source_audit_equals_dense_tables(spark, monkeypatch, group_block, term_block, counted):
    monkeypatch.setattr(divergence, "GROUP_BLOCK", group_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    monkeypatch.setattr(divergence, "COUNTED_TERMS", counted)
    rng = random.Random(7)
    vocabulary = [mixed(rng, "abcÉé", 3) + "x" for _ in range(60)] + ["Ab", "aB", "日本", "a1b", "　"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["en", "fr", None, ""]), f"s{rng.randint(0, 6)}")
            for i in range(200)]
    rows += [(1, None, "en", None), (2, "", "de", "s1"), (3, "rare words only", "de", "s2"), (3, "rare words only", "de", "s2"),
             (None, "word " * 20_000, "en", "s1"), (5, "1 2 3", "it", "s1")]
    found = divergence.audit_sources(table(spark, rows), top=10).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_audit(rows, 10)
    assert divergence.audit_sources(table(spark, [])).count() == 0
