"""Texts that fill much of a corpus, and tables whose columns are named like the operators' own."""

from sirocco.llm import html_extraction, language_id, secret_scan, sharding


def test_copies_of_a_text_enter_a_sample_once(spark, monkeypatch):
    hot = [("the same words again and 12 again", "en")] * 500
    docs = spark.createDataFrame(hot + [("une phrase bien plus rare 34", "fr"), (None, "fr"), ("x", None)], "text string, lang string")
    seen = {}
    monkeypatch.setattr(language_id.ContextTrees, "train", lambda texts: seen.update(texts))
    language_id.train_on_sample(docs, sample_docs=1)
    assert {k: len(v) for k, v in seen.items()} == {"en": 1, "fr": 1}
    drawn = []
    monkeypatch.setattr(secret_scan.SecretField, "train", lambda chains: None)
    monkeypatch.setattr(secret_scan, "labelled_chains", lambda texts: drawn.extend(texts))
    secret_scan.train_on_sample(docs, sample_docs=1000)
    assert len(drawn) == len(set(drawn)) and len(drawn) >= 2


def test_pages_keep_columns_named_like_inner_ones(spark):
    ddl = "page_id long, url string, html string, host string, template string, row int, text string, Main_Text string"
    pages = spark.createDataFrame([(1, "http://a.example", "<p>Hi</p>", "h", "t", 5, "x", "old"), (None,) * 8], ddl)
    found = html_extraction.extract_main_text(pages)
    assert found.columns == [*pages.columns[:-1], "main_text"]
    assert {tuple(r) for r in found.collect()} == {(1, "http://a.example", "<p>Hi</p>", "h", "t", 5, "x", "Hi"), (None,) * 7 + ("",)}


def test_sorting_tasks_grow_with_the_bytes(spark, monkeypatch):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', 20) as text")
    few = sharding.balanced_shards(docs, cell_bytes=500)
    monkeypatch.setattr(sharding, "TASK_BYTES", 1000)
    many = sharding.balanced_shards(docs, cell_bytes=500)
    assert sorted(few.collect()) == sorted(many.collect())
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert f", {300 * 101 // 1000 + 1})" in plan
