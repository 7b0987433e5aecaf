"""Main text of pages that are built unlike each other, broken ones among them."""

import time

import pytest

from fleetlens.llm.html_text import extract_main_text, learn_tag_costs, main_text

TEXT = "Some plain words that make a text of a certain length, and some more of them to follow."


def test_short_rows_of_a_table_and_what_follows_them_stay():
    rows = "".join(f"<tr><td>{i}</td><td>v{i}</td></tr>" for i in range(30))
    cells = "\n".join(f"{i}\nv{i}" for i in range(30))
    for tag in ("article", "div"):
        page = f"<body><nav>Home</nav><{tag}><p>{TEXT}</p><table>{rows}</table><p>The end.</p></{tag}><footer>Imprint</footer></body>"
        assert main_text(page, {}) == f"{TEXT}\n{cells}\nThe end."


def test_title_and_author_in_the_header_of_an_article_stay():
    page = f"<body><header>Site name</header><article><header><h1>A title</h1><p>By me</p></header><p>{TEXT}</p></article></body>"
    assert main_text(page, {}) == f"A title\nBy me\n{TEXT}"


def test_quotes_open_only_after_an_equals_sign():
    page = f"<article><p title=it's>{TEXT}</p><p data-x='a > b'>Second.</p><p \">It's the third.</p></article>"
    assert main_text(page, {}) == f"{TEXT}\nSecond.\nIt's the third."


@pytest.mark.parametrize("name", ["alert warning", "wp-ads", "ad_slot-2", "comment-list", "Sidebar", "share-buttons"])
def test_notices_and_adverts_inside_an_article_go(name):
    assert main_text(f"<article><p>{TEXT}</p><div class='{name}'>Buy this</div><p>The end.</p></article>", {}) == f"{TEXT}\nThe end."


@pytest.mark.parametrize("name", ["no-sidebar", "comments-open", "lead", "header-image", "shared-history"])
def test_elements_with_similar_names_stay(name):
    assert main_text(f"<article><p>{TEXT}</p><div class='{name}'>Read this</div></article>", {}) == f"{TEXT}\nRead this"


def test_markup_inside_scripts_and_comments_is_no_markup():
    page = f"<script>var t = '<article>x</p>';</script><!-- <p>old --><article><p>{TEXT}<style>p {{}}</style></p></article><script>open"
    assert main_text(page, {}) == TEXT


@pytest.mark.parametrize("tag", ["<script ", "<div>", "<b>", "<p><button><span>", "<!--", '<a href="', "<li><ul>", "<article>", "<"])
def test_time_grows_with_the_length_of_broken_pages(tag):
    def seconds(length):
        began = time.process_time()
        main_text(tag * (length // len(tag)), {})
        return time.process_time() - began

    # Sixteen times the length would take 256 times as long if every tag looked at all others.
    assert seconds(1 << 20) < 0.5 + 64 * seconds(1 << 16)


def test_pages_without_html_have_an_empty_text(spark):
    rows = [(1, "u", f"<article><p>{TEXT}</p></article>", "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "", "x"), (None, "u", TEXT, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages, learn_tag_costs(pages)).collect()
    expected = [(1, "u", TEXT, len(TEXT)), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0), (None, "u", TEXT, len(TEXT))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert extract_main_text(pages.limit(0), {}).count() == 0
