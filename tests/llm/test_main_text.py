import time

from timecover.llm.main_text import extracted, main_text

LONG = "A long sentence, with marks and many words in it, as articles have. Another one follows; it ends here."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head><body>
        <header><p>Site name, since 1999.</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
        <div class="ad banner">{LONG}</div><div id="cookie-notice"><p>We use cookies, really.</p></div>
        <article><h1>Head &amp;   line</h1><!-- no --><p>{LONG}<p><b>Bold</b> and<br>new&nbsp;line</p><p>Short.</p>
        <form><input name="q"><button>Send</button></form><div class="comments"><p>{LONG}</p></div></article>
        <aside><p>{LONG}</p></aside><footer>&copy; Someone, 2020.</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["Head & line", LONG, "Bold and new line", "Short."]


def test_paths_decide_without_an_article_element():
    links = "".join(f"<li><a href='/{k}'>Link {k}</a></li>" for k in range(20))
    page = f"<div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p><p>Yes.</p></div>"
    assert main_text(page).split("\n\n") == [LONG, LONG, "Yes."]


def test_the_story_is_kept_among_several_article_elements():
    story = f"<h1>Head</h1><p>{LONG}</p>" + f"<p>{LONG}</p>" * 5
    whole = ["Head", *[LONG] * 6]
    teaser, comment = "<article><p>More news.</p></article>", f"<article class='comment'><p>{LONG}</p></article>"
    for page in (f"<article>{story}</article>{teaser}{comment}", f"{teaser}<main><article>{story}</article>{teaser}</main>",
                 f"<article>{story}</article><div id='comments'>{comment * 20}</div>"):
        assert main_text(page).split("\n\n") == whole
    assert main_text(f"<article>{story}</article><div>Part 2</div><article>{story}</article>").split("\n\n") == whole * 2


def test_names_around_and_in_the_article_do_not_hide_it():
    for names in ("class='layout no-sidebar'", "id='page' class='has-sidebar'", "class='sidebar-layout menu'"):
        assert main_text(f"<div {names}><article><p>{LONG}</p></article></div>") == LONG
        assert main_text(f"<div {names}><p>{LONG}</p></div><div class='menu'><p>Menu</p></div>") == LONG
    links = "".join(f"<li>Link {k}</li>" for k in range(9))
    page = f"""<article><p>{LONG}</p><p class="notice">{LONG}</p><section class="related"><p>{LONG}</p></section>
        <div class="social"><ul>{links}</ul></div></article>"""
    assert main_text(page).split("\n\n") == [LONG] * 3


def test_a_form_around_the_page_is_no_form():
    inner = f"<p>{LONG}</p><p>{LONG}</p>"
    field = "<form><p>Your name, please.</p><input name='n'></form><fieldset>Size, colour.<input name='s'></fieldset>"
    for page in (f"<form id='page'><div>{inner}</div></form>", f"<form class='layout'><article>{inner}</article></form>",
                 f"<form><div>{inner}{field}</div></form>", f"<form><article>{inner}{field}</article></form>"):
        assert main_text(f"<body>{page}</body>").split("\n\n") == [LONG] * 2


def test_time_follows_the_length_of_deeply_nested_pages():
    def seconds(piece, n):
        start = time.process_time()
        assert LONG in main_text(piece * n + LONG)
        return time.process_time() - start

    for piece in ("<div>a ", "<div class='widget'>a ", "<b>a ", "<p><i>"):
        assert seconds(piece, 50_000) < 40 * seconds(piece, 5_000) + 0.5


def test_broken_and_empty_pages(spark):
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text(f"<article><p>{LONG}</p><p>cut of") == f"{LONG}\n\ncut of"
    assert main_text(f"<article><p>{LONG}</p><p cla") == LONG
    deep = "<div>" * 3000 + LONG
    assert main_text(deep) == LONG
    table = spark.createDataFrame([(1, "u", None, "x"), (None, None, f"<p>{LONG}", "y"), (1, "u", None, "x")],
                                  "page_id long, url string, html string, text string")
    found = extracted(table).collect()
    assert sorted((str(r.page_id), r.text, r.n_chars) for r in found) == [("1", "", 0), ("1", "", 0), ("None", LONG, len(LONG))]
    assert extracted(table.limit(0)).count() == 0
