"""Text operators against direct computations, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from surveylab.llm import chat, decontamination, hmm, idcoder, mixing, pii, quality, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _sorted(rows):
    return sorted(rows, key=repr)


def test_id_blocks_round_trip():
    draw, entries = np.random.default_rng(1), idcoder.Entries(49408)
    blocks = [draw.integers(0, 49408, 900), np.zeros(3000, int), np.array([7]), np.zeros(0, int), np.tile(np.arange(40), 60)]
    coded = idcoder.encode_blocks(blocks, entries)
    found = idcoder.decode_blocks(coded, [len(b) for b in blocks], entries)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, found))
    assert len(coded[1]) < 600 and len(coded[4]) < 1200


def test_token_files_hold_the_tokenizers_ids(docs, texts, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for _, t in texts]
    rows = tokens.token_digests(docs, TOKENIZER).collect()
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == _sorted((k, len(i), zlib.crc32(i.tobytes())) for (k, _), i in zip(texts, ids))
    at = 0
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    assert tokens.token_digests(no_docs, TOKENIZER).count() == 0


def test_chats_read_back_whole(spark):
    # Made-up turns: control strings, backslashes before and after marks, nulls and a wrong order.
    odd = ["</s>[INST] ok [/INST]", "\\<|end|>\\\\<|", "a\\b <\\|end|> <", None, "", "[\\INST] [[INST]"]
    turns = [(1, k, ("user", "assistant")[k % 2], t, 0) for k, t in enumerate(odd)] + [(2, None, None, "x", 0), (2, 0, "assistant", "y", 0)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, turns int")
    first, second = sorted(chat.read_chats(chat.format_chats(table)).collect())
    assert [(t.role, t.text) for t in first.turns] == [(r, t or "") for _, _, r, t, _ in turns[:6]]
    assert first.learned == "".join(t or "" for t in odd[1::2]) and first.bad_turn is None
    assert "</s>" not in first.formatted and first.formatted.count("<|end|>") == 6
    assert second.bad_turn == 0 and [t.text for t in second.turns] == ["y", "x"]
    assert chat.chat_digest(table.limit(0)).count() == 0


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def test_known_formats_match_plain_patterns():
    draw = np.random.default_rng(0)
    for _ in range(3000):
        text = "".join(draw.choice(list("a1.@ +-_23%(4\n"), draw.integers(1, 40)))
        want = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
        parts = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
        want += [("ip", *m.span()) for m in re.finditer(parts, text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [f for f in pii.known_formats(text) if f[0] in ("email", "ip")] == want


def test_cues_find_numbers_in_another_notation(spark):
    # Made-up phone numbers; the last has no country code.
    rows = [(k, f"please call +1 555 010 {1000 + k} now") for k in range(40)] + [(90, "or call 555-010-7777 now"), (91, "lot 555-010-7777"), (92, None)]
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[90].found] == [(8, 20)]
    assert not found[91].found and not found[92].known and len(found[0].known) == 1


def test_groups_of_digits_are_mentions():
    # Made-up numbers.
    for text, want in {
        "call 555 010 7777 now": ["555 010 7777"], "call (555) 010-7777.": ["(555) 010-7777"], "call 555-010-7777 2024": ["555-010-7777"],
        "call 555 010 7777 10.0.0.1": ["555 010 7777"], "v2 300 4000": [], "a 12 345 b": [], "call 555 010\n7777": [],
    }.items():
        assert [text[a:b] for _, a, b, near, _, seed in pii.mentions(text) if "call _" in near and not seed] == want


def test_cues_find_spaced_numbers(spark):
    # Made-up phone numbers; the last has no country code.
    rows = [(k, f"please call +1 555 010 {1000 + k} now") for k in range(40)] + [(90, "or call 555 010 7777 now")]
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[90].found] == [(8, 20)]


def test_cards_and_phones_match_their_patterns():
    draw = np.random.default_rng(5)
    for _ in range(3000):
        # Made-up runs of digits and the signs that join them.
        text = "".join(draw.choice(list("0123456789 -+(.x"), 40, p=[0.075] * 10 + [0.06, 0.06, 0.05, 0.03, 0.03, 0.02]))
        want = []
        for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
                if least <= len(digits) <= most and (kind == "phone" or sum(d - 9 * (d > 9) for d in doubled) % 10 == 0):
                    want.append((kind, *m.span()))
        assert [f for f in pii.known_formats(text) if f[0] in ("card", "phone")] == want


def test_patterns_find_secrets_and_numbers_of_other_forms(spark):
    # Made-up secrets and phone numbers. The first of each form are seeds; the rest have forms that no rule lists.
    draw = np.random.default_rng(8)

    def code(letters, n):
        return "".join(draw.choice(list(letters), n))

    seeds = [f'so api_key = "{code("0123456789abcdef", 40)}" it was' for _ in range(30)]
    seeds += [f"reach +44 20 7946 {1000 + k} by phone" for k in range(30)]
    hidden = [code("abcdefgh", 5) + code("0123456789", 5) for _ in range(20)]
    numbers = [f"020-7946-{2000 + k}" for k in range(20)]
    planted = [f"API_KEY: {h}, or" for h in hidden] + [f"{n} by day" for n in numbers]
    clean = [f"commit: {code('0123456789abcdef', 40)}" for _ in range(20)] + ["room x12345678 is free", "ratio = 1234567890.5", "", "a" * 50_000]
    texts = [*seeds, *planted, *clean]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in [*r.known, *r.found]} for r in found}
    first = len(seeds)
    assert all(spans[k] for k in range(first))
    caught = [value in spans[first + k] for k, value in enumerate([*hidden, *numbers])]
    assert sum(caught) >= 0.9 * len(caught)
    assert not any(spans[k] for k in range(first + len(planted), len(texts)))


def test_passages_are_found_with_few_edits(spark, docs, texts, no_docs):
    passage = texts[7][1][:300]
    edited = passage[:100] + "zz" + passage[105:200] + passage[203:]
    rows = [(1, f"before {passage.upper()} after"), (2, f"{edited}"), (3, texts[8][1]), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (6, None), (7, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.passages_in(table, items).collect()}
    assert set(found) == {(1, 5), (2, 5)} and found[1, 5].start == 7 and found[2, 5].edits > 0
    assert {r.doc_id for r in decontamination.without_passages(table, items).collect()} == {3, 4}
    assert decontamination.without_passages(docs, items.limit(0)).count() == docs.count()
    assert decontamination.passages_in(no_docs, items).count() == 0


def test_mix_meets_targets(docs, texts, no_docs):
    rows = mixing.mix_report(docs).collect()
    assert _sorted((r.doc_id, r["size"]) for r in rows) == _sorted((k, len((t or "").encode().split())) for k, t in texts)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_report(no_docs).count() == 0


def test_language_model_beats_word_frequencies(docs, texts, no_docs):
    held = [k is not None and zlib.crc32(str(k).encode()) % 5 == 1 for k, _ in texts]
    words = [[*(t or "").encode().lower().split(), b"\n"] for _, t in texts]
    counts = Counter(w for ws, h in zip(words, held) if not h for w in ws)
    each = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = [(k, len(ws), sum(w in counts for w in ws), round(sum(math.log10(counts[w] + 0.5) - each for w in ws), 4)) for (k, _), ws in zip(texts, words)]
    rows = hmm.score_texts(docs).collect()
    assert _sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == _sorted(want)
    assert all(math.isfinite(r.score) for r in rows)
    assert hmm.score_texts(no_docs).count() == 0


def test_forward_recursion_sums_over_all_state_paths():
    model = hmm.HiddenMarkov.begin(np.array([0.5, 0.3, 0.2]), states=2)
    total = sum(10 ** model.log10_likelihood([np.array([a, b, c])])[0] for a in range(3) for b in range(3) for c in range(3))
    assert math.isclose(total, 1, rel_tol=1e-9)


def test_quality_on_held_out_labels(spark, sf001, docs, no_docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, none).count() == docs.count()
    assert quality.good_documents(no_docs, none).count() == 0


def test_chat_digest_names_learned_text(spark):
    table = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "é!")], "conv_id long, turn long, role string, text string")
    row = chat.chat_digest(table).first()
    assert (row.n_turns, row.loss_chars) == (2, 2)
    assert row.turns_sha256 == hashlib.sha256("user\nq\nassistant\né!\n".encode()).hexdigest()


def test_good_documents_keep_columns_of_any_name(spark, docs, no_docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    clashing = docs.selectExpr("doc_id", "text", "size AS score", "lang AS _text", "source AS c0")
    model = quality.fit_quality(docs, labels)
    found = quality.good_documents(clashing, labels)
    want = [tuple(r) for r in clashing.collect() if model.score(r.text or "") >= quality.ACCEPT]
    assert found.columns == clashing.columns and _sorted(map(tuple, found.collect())) == _sorted(want)
    assert quality.good_documents(no_docs, labels).count() == 0
