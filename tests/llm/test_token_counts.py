import os

from tokenizers import Tokenizer

from shelfspark.llm.token_counts import PieceCounts, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark):
    texts = ["", None, " ", "It's  the\n\n end\t!", "don'T we'll x'd", "a<|endoftext|>b <|endoftext|>", "<|endoftext|>",
             "<|endoftext|", "naïve  Straße 漢字かな 🙂🙂 ١٢٣", "x" * 3000, "    y​ z\x1c\x1d w\x85 v ", "ab " * 5000]
    texts += ["".join(f"a{chr(point)} {chr(point)}1 " for point in range(start, start + 256) if not 0xD800 <= point < 0xE000)
              for start in range(0, 0x3100, 256)]
    rows = [(i % 7 if i else None, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = Tokenizer.from_file(FILE)
    want = sorted(((i or -1), len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
                  for i, text, _ in rows)
    got = token_counts(docs, FILE).collect()
    assert sorted(((row.doc_id or -1), row.n_bytes, row.n_tokens) for row in got) == want
    assert all(row.over_limit == (row.n_tokens > 512) for row in got)
    assert token_counts(docs.limit(0), FILE).collect() == []


def test_full_table_of_pre_tokens_is_emptied():
    with open(FILE, encoding="utf-8") as file:
        counts = PieceCounts(file.read())
    counts.limit = 3
    texts = ["one two three four", "five six one", "two two"]
    assert [counts.count([text]) for text in texts] == [[4], [3], [2]]
