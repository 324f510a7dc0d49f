from lakeworks.operators import documents as d
from lakeworks.plans import documents as doc_plans

FILES = "path string, content string"
LEDGER = ", ".join(f"{c} string" for c in d.LEDGER_COLUMNS)

ARTICLE = (
    "---\r\ntitle: T\r\n---\r\n"
    "![](../static/a.png)\n"
    "Two on a line ![x](one.png) and ![](two.png)\n"
    '![](../static/q.png "Quoted")\n'
    "Price $5 ![](../static/a.png)\n"
    "![cap $1](/static/b.png)\n"
)


def corpus(spark):
    files = spark.createDataFrame([("posts/p1/index.md", ARTICLE), ("posts/p2.MD", "![](missing.png)"),
                                   ("posts/readme.txt", "![](../static/a.png)"), ("_draft.md", "")], FILES)
    return d.corpus(files)


def test_corpus_and_links(spark):
    docs = corpus(spark)
    assert sorted(r.path for r in docs.collect()) == ["_draft.md", "posts/p1/index.md", "posts/p2.MD"]
    assert "\r" not in docs.where("path = 'posts/p1/index.md'").first().text
    links = d.image_links(docs).where("path = 'posts/p1/index.md'").orderBy("position").collect()
    # Greedy alt text: two images on one line form one match whose alt runs to the last "](".
    assert [r.link_path for r in links] == ["../static/a.png", "two.png", '../static/q.png "Quoted"',
                                            "../static/a.png", "/static/b.png"]
    assert [r.alt_text for r in links] == [None, "x](one.png) and ![", None, None, "cap $1"]


def test_resolve_merge_and_rewrite(spark):
    docs = corpus(spark)
    inv = spark.createDataFrame([("posts/static/a.png",), ("static/b.png",)], "key string")
    links = d.image_links(docs)
    resolved = {(r.path, r.position): r.resolved_key for r in d.resolve_assets(links, inv, ["static"]).collect()}
    assert resolved == {("posts/p1/index.md", 0): "posts/static/a.png", ("posts/p1/index.md", 3): "posts/static/a.png",
                        ("posts/p1/index.md", 4): "static/b.png"}
    ledger = spark.createDataFrame([], LEDGER)
    new = d.new_ledger_rows(links, d.resolve_assets(links, inv, ["static"]), ledger).collect()
    assert [(r.rel_img_path, r.original_link_md, r.abs_img_path) for r in new] == [
        ("../static/a.png", "![](../static/a.png)", "/srv/site/posts/static/a.png")]
    merged = ledger.unionByName(spark.createDataFrame(new, LEDGER))
    assert d.new_ledger_rows(links, d.resolve_assets(links, inv, ["static"]), merged).count() == 0
    ready = spark.createDataFrame([("posts/p1/index.md", "../static/a.png", "/srv/a", "![](../static/a.png)", None, "A $1",
                                    "![A $1](../static/a.png)", "READY_TO_UPDATE"),
                                   ("gone.md", "x.png", "/srv/x", "![](x.png)", None, "X", "![X](x.png)", "READY_TO_UPDATE"),
                                   ("posts/p1/index.md", "n.png", "/srv/n", "![](n.png)", None, None, None, "READY_TO_UPDATE")], LEDGER)
    out = {r.path: r for r in d.rewrite_articles(docs, ready).collect()}
    assert out["posts/p1/index.md"].applied == 1
    assert out["posts/p1/index.md"].text.count("![A $1](../static/a.png)") == 2
    assert out["posts/p2.MD"].applied == 0
    status = {(r.article_path, r.rel_img_path): r.status for r in d.mark_updated(ready, docs).collect()}
    assert status == {("posts/p1/index.md", "../static/a.png"): "UPDATED", ("gone.md", "x.png"): "READY_TO_UPDATE",
                      ("posts/p1/index.md", "n.png"): "READY_TO_UPDATE"}


def test_context_window_counts_code_points(spark):
    text = "é" * 1500 + "![](a.png)" + "ü" * 1500
    df = spark.createDataFrame([("p.md", text)], "path string, text string")
    ctx = d.link_context(df, d.image_links(df)).first().context
    assert ctx == "é" * 1000 + "![](a.png)" + "ü" * 1000


def test_captioning_records_failures_and_resumes(spark, scratch):
    docs = corpus(spark)
    ledger = spark.createDataFrame([
        ("posts/p1/index.md", "../static/a.png", "/srv/a", "![](../static/a.png)", None, None, None, "INFERENCE_REQUIRED"),
        ("posts/p2.MD", "missing.png", "/srv/m", "![](missing.png)", None, None, None, "INFERENCE_REQUIRED")], LEDGER)

    def model(context, rel, absolute):
        # A stand-in model made up for the test: fails for one image.
        if rel == "missing.png":
            raise RuntimeError("no image")
        return "alt for " + rel

    out = {r.rel_img_path: r for r in doc_plans.generate(spark, docs, ledger, model, scratch).collect()}
    assert out["../static/a.png"].status == "READY_TO_UPDATE"
    assert out["../static/a.png"].new_link_md == "![alt for ../static/a.png](../static/a.png)"
    assert out["missing.png"].status == "INFERENCE_REQUIRED"
    errors = spark.read.parquet(scratch + "/captions").where("error is not null").count()
    assert errors == 1


def test_alt_text_runs_continue_with_new_articles(spark, scratch):
    from lakeworks.operators import documents as operators
    from lakeworks.plans import documents as plans

    def name(context, rel, absolute):
        return "Picture " + rel.rsplit("/", 1)[-1]

    def never(context, rel, absolute):
        raise AssertionError("an answered link was sent to the model again")

    inventory = spark.createDataFrame([("site-content", "static/a.png"), ("site-content", "static/b.png")], "bucket string, key string")
    ledger = spark.createDataFrame([], ", ".join(f"{c} string" for c in operators.LEDGER_COLUMNS))
    articles = [("content/one.md", "x ![](/a.png)"), ("content/two.md", "y ![](/b.png)")]
    first, both = (spark.createDataFrame(articles[:n], "path string, text string") for n in (1, 2))
    plans.continue_alt_text(spark, first, inventory, ledger, name, scratch)
    plans.continue_alt_text(spark, both, inventory, ledger, name, scratch)
    corpus = plans.continue_alt_text(spark, both, inventory, ledger, never, scratch)
    assert {r.path: r.text for r in corpus.collect()} == {
        "content/one.md": "x ![Picture a.png](/a.png)", "content/two.md": "y ![Picture b.png](/b.png)"}
    rows = plans.storage.read_latest(spark, scratch + "/ledger").collect()
    assert sorted((r.article_path, r.status) for r in rows) == [("content/one.md", "UPDATED"), ("content/two.md", "UPDATED")]


def test_image_usage_counts_every_target(spark):
    files = [("posts/a.md", "![x](one.png) and ![](/static/two.GIF \"Title\")\n`![](one.png)` [text](one.png)"),
             ("posts/b.md", "![](../posts/one.png)![](two.GIF)\n![](gone.png) ![](notes.txt)"), ("posts/c.txt", "![](one.png)")]
    stored = [("posts/one.png", 5), ("static/two.GIF", 7), ("static/unused.jpeg", 9), ("posts/notes.txt", 1), ("posts/one.png.bak", 2)]
    docs = d.corpus(spark.createDataFrame(files, FILES))
    got = d.image_usage(docs, spark.createDataFrame(stored, "key string, size bigint"), ["static"]).collect()
    assert sorted(map(tuple, got)) == [("posts/one.png", 5, 3, 2), ("static/two.GIF", 7, 2, 2), ("static/unused.jpeg", 9, 0, 0)]
