"""Tests for main text extraction. All pages and URLs here are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from basketworks.llm import main_text, queries
from basketworks.llm.main_text import extract_main_text
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    collect_by_id,
    documents,
    prose,
    settings,
)

SCHEMA = "page_id long, url string, html string"
BODY = prose(0, 40)
MENU = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(5))
SINGLE_PAGES = {
    None: "",
    "": "",
    "just  text": "just text",
    f"<nav>{MENU}</nav><div class=ad>Buy now</div><footer>{BODY}</footer>": "",
    "<P>a &amp; b&#33; &lt;p&gt;<p>un<b>bro</b>ken\n line<br>on<br><br>new": "a & b! <p>\n\nunbroken line on\n\nnew",
    '<script>w("<p>no</p>")</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2</p><!-- open': "1 < 2",
    f"<p>big &#{'9' * 5000}; &#{'0' * 5000}65;": "big � A",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    "<article>" + "<p>again</p>" * 30_000: "\n\n".join(["again"] * 30_000),
    f"<form><div class='page has-sidebar'><h1>Title</h1><p>{BODY}</div></form>": f"Title\n\n{BODY}",
    f"<div class=post><div>{BODY}</div><div>end</div></div><div>Imprint</div>": f"{BODY}\n\nend",
    f"<div><h1>Title</h1><div class=text>{BODY}</div><p>Print</p><div class=text>end</div>": f"Title\n\n{BODY}\n\nend",
    f"<div class=q><h1>Title</h1>{BODY}</div><div class=r>{prose(1, 60)}</div>": f"Title\n\n{BODY}",
    "<div class=header><h1>Site</h1></div>": "",
    f"""<header><h1>Site</h1></header><div id=cookieNotice>We use cookies</div><main><article>
    <header><h1>Title</h1><p>By someone</p></header><section><h2 id=related-work>Part</h2><p>{BODY} <a href=x>see</a>.
    </section><div class="ad-slot">Buy</div><ul><li>one<li>two</ul><p hidden>unseen</p><ul><li>{MENU}</ul>
    <form><label>Mail</label></form><section class=comments><article><p>{BODY * 3}</article></section></article>
    <aside>{BODY}</aside></main>""": f"Title\n\nPart\n\n{BODY} see.\n\none\n\ntwo",
}
MORE, LONG = prose(2, 40), prose(3, 150)
COMMENTS = f"<div id=comments><p>{LONG}</div>"
IMPRINT = "<div>Imprint text</div>"
# Ambiguous or malformed markup, mapped to the expected article blocks.
MISLEADING_PAGES = {
    f"<article><p>{BODY}<pre>x = 1 <span class=hljs-comment># why</span></pre></article>": [
        BODY,
        "x = 1 # why",
    ],
    f"<article><p>{BODY} <a class=related-link href=x>see</a> now<p><a class=share>Share</a>": [
        f"{BODY} see now"
    ],
    f"<article><h1 class=post-header>T</h1><p>{BODY}<h2 class=section-header>S</h2>{MORE}": [
        "T",
        BODY,
        "S",
        MORE,
    ],
    f"<div class=content-sidebar-wrap><main><h1>T</h1><p>{BODY}</main></div>{COMMENTS}": [
        "T",
        BODY,
    ],
    f"<article class='post comments-open'><h1>T</h1><p>{BODY}</article>{COMMENTS}": [
        "T",
        BODY,
    ],
    f"<form><nav>{MENU}</nav><div class=content><h2>T</h2><p>{BODY}</div></form>": [
        "T",
        BODY,
    ],
    f"<form><h2>Sign in</h2><p>{BODY}</form><div class=banner><h1>Site</h1><p>Motto</div>{COMMENTS}": [],
    f"<a href=/><img src=x><div class=content><h1>T</h1><p>{BODY}</div>{IMPRINT}": [
        "T",
        BODY,
    ],
    f"<div class=q><a id=top /><h2>T</h2><p>{BODY}</div>{IMPRINT}": ["T", BODY],
    f"<b><div class=ad>Buy</b> now</div><p>{BODY}": [BODY],
    f"<span class=ad><div>Buy</span></div><p>{BODY}": [BODY],
    f"<font><div class=content><p>{BODY}</font><p>{MORE}</div>{IMPRINT}": [BODY, MORE],
    f"<div class=content><p>{BODY}<table><tr><td>x</div></table><p>{MORE}</div>{IMPRINT}": [
        BODY,
        "x",
        MORE,
    ],
    f"<article><header><h1>T</h1><p>By me<p class=lead>{BODY}</header><p>{MORE}</article>": [
        "T",
        BODY,
        MORE,
    ],
    f"<article><div class=a><h1>T</h1></div><div class=b><div class=text>{BODY}</div></div></article>": [
        "T",
        BODY,
    ],
    f"<div class=post><h2 class=entry-title>T</h2><div class=post-body><p>{BODY}</div></div>": [
        "T",
        BODY,
    ],
    f"<div class=a><h1>Site</h1></div><div class=b><div class=text><h2>T</h2>{BODY}</div></div>": [
        "T",
        BODY,
    ],
    f"<div><div class=a><h1>Site</h1></div><div class=text><h2>T</h2>{BODY}</div></div>": [
        "T",
        BODY,
    ],
    f"<main><article><h1>T</h1>{BODY}</article><section><article>{LONG}</article></section></main>": [
        "T",
        BODY,
    ],
    f"<article><h1>T</h1><p>{BODY}<section><article>{MORE}</article></section></article>": [
        "T",
        BODY,
    ],
}
# Common markup inserted mid-article, mapped to the blocks that must be extracted from it.
INSERTED_MARKUP_CASES = {
    **{
        f"<section id={name}>{LONG}</section>": [LONG]
        for name in ("side-effects", "social-history", "related-work")
    },
    **{
        f"<p class={name}>Kept": ["Kept"]
        for name in ("market-share", "lunch-menu", "header-files", "public-comments")
    },
    "<section id=cookies><h2>Cookies</h2><p>We bake them.</section>": [
        "Cookies",
        "We bake them.",
    ],
    "<p>It rose to <span class=share-price>12</span> <i class=alert>today</i>.": [
        "It rose to 12 today."
    ],
    "<table><tr class=header><th>Year<td class=comment>Note<tr><td>2021</table>": [
        "Year",
        "Note",
        "2021",
    ],
    "<section><header><h2>Part two</h2></header><p>Text</section>": [
        "Part two",
        "Text",
    ],
    "<table><tr><td>By<td><a href=1>one firm</a>, <a href=2>another</a></table>": [
        "By",
        "one firm, another",
    ],
    "<div class='xy-related'><h3>More</h3><a href=1>Another story</a></div>": [],
    **{
        f"<div class={name}>Buy now</div>": []
        for name in ("advert-300x250", "xy-ad-123", "newsletter-cta")
    },
    "<div class=xy-share><h3>Please share this:</h3><a href=1>A</a> <a href=2>B</a></div>": [],
    f"<div class=share-price>12</div><div class=cookie-recipe>{LONG}</div>": [
        "12",
        LONG,
    ],
    "<div class=acme-newsletter><p>Join our list<form><input></form></div>": [],
    f"<div class=ad-container><p>{LONG}</div><p class=cookie-notice>Accept": [],
    f"<table><tr><td>{MENU}<td>{MENU}</table>": [],
}
MISLEADING_PAGES |= {
    f"<article><h1>T</h1><p>{BODY}</p>{markup}<p>{MORE}</article>{IMPRINT}": [
        "T",
        BODY,
        *blocks,
        MORE,
    ]
    for markup, blocks in INSERTED_MARKUP_CASES.items()
} | {
    f"<main><h1>T</h1><div class=builder-widget-container><p>{BODY}</div></main>{IMPRINT}": [
        "T",
        BODY,
    ],
    f"<main><h1>T</h1><div class=widget><div class=widget-container><p>{BODY}</div></div></main>": [
        "T",
        BODY,
    ],
    f"<header><h1>Site</h1></header><div class=content-sidebar-wrap><article><h2>T</h2>{BODY}</article>": [
        "T",
        BODY,
    ],
    f"<article><h1>T</h1><p>{BODY}<section id=comments><h2>Comments</h2><p>{LONG}</section></article>": [
        "T",
        BODY,
    ],
    f"<article><h1>T</h1><p>{BODY}<div class=xy-comments><p>{LONG}</div></article>": [
        "T",
        BODY,
    ],
    f"<div class=q><p>{BODY}</div><div class=xy-sidebar><p>{LONG}</div>": [BODY],
}
SINGLE_PAGES |= {page: "\n\n".join(blocks) for page, blocks in MISLEADING_PAGES.items()}


def test_extracts_single_pages_with_and_without_host(spark):
    pages = list(SINGLE_PAGES)
    rows = [(n, f"https://host{n}.example.org/", page) for n, page in enumerate(pages)]
    rows += [(100 + n, [None, "", "://"][n % 3], page) for n, page in enumerate(pages)]
    actual = collect_by_id(extract_main_text(documents(spark, rows, SCHEMA)))
    for page_id, url, page in rows:
        assert tuple(actual[page_id]) == (
            page_id,
            url,
            SINGLE_PAGES[page],
            len(SINGLE_PAGES[page]),
        )


@pytest.mark.parametrize("join_settings", [{}, NO_BROADCAST_SETTINGS])
def test_host_template_selects_article_over_longer_comments(
    spark, tiny_slices, join_settings
):
    def build_page(n: int, article_words: int, comment_words: int) -> str:
        return (
            f'<div class="qa item-{n}"><p>{prose(n, article_words)}</p><div class=zz>Try our app</div></div>'
            f"<div class=qb><p>{prose(100 + n, comment_words)}</p></div><div class=qc>{prose(99, 300)}</div>"
        )

    sizes = [(80, 10)] * 6 + [(10, 200), (0, 50)]
    rows = [
        (n, f"http://{'WWW.' * (n % 2)}a.example.org:80/{n}", build_page(n, *size))
        for n, size in enumerate(sizes)
    ]
    rows += [
        (
            n,
            "http://a.example.org/other",
            f"<table><tr><td>{MENU}<td>{prose(n, 30)}</table>",
        )
        for n in (20, 21)
    ]
    rows.append(
        (
            22,
            "//a.example.org",
            f"<div class='qa item-22'>Offer</div><article>{prose(22, 30)}</article>",
        )
    )
    with settings(spark, join_settings):
        actual = extract_main_text(documents(spark, [*rows, rows[0]], SCHEMA)).collect()
    expected = [(n, prose(n, n_words)) for n, (n_words, _) in enumerate(sizes)] + [
        (n, prose(n, 30)) for n in (20, 21, 22)
    ]
    assert sorted((row.page_id, row.text) for row in actual) == sorted(
        [*expected, expected[0]]
    )


def test_removes_boilerplate_paragraph_repeated_across_pages(spark):
    template = "<article><p class=x1>{}<p class=x2>Support our work<p>{}</article>"
    rows = [
        (n, f"http://a.example.org/{n}", template.format(prose(n, 30), prose(-n, 9)))
        for n in range(4)
    ]
    actual = collect_by_id(extract_main_text(documents(spark, rows, SCHEMA)))
    assert [actual[n].text for n in range(4)] == [
        f"{prose(n, 30)}\n\n{prose(-n, 9)}" for n in range(4)
    ]


def test_article_duplicated_across_urls_is_not_treated_as_boilerplate(spark):
    layouts = {
        f"<div class=a><p>{BODY}</div><div class=b>Page {{n}} seen today</div>": BODY,
        f"<article><h1>T</h1><div class=entry-content>{BODY}</div></article><div>{MORE} {{n}}</div>": f"T\n\n{BODY}",
        f"<article><h1>T{{n}}</h1><div class=text>{BODY}</div></article><div>{MORE} {{n}}</div>": f"T{{n}}\n\n{BODY}",
    }
    cases = [
        (
            f"http://{host}-{n_copies}.example.org/{n}",
            page.format(n=n),
            text.format(n=n),
        )
        for host, (page, text) in enumerate(layouts.items())
        for n_copies in (2, 3, 50)
        for n in range(n_copies)
    ]
    result_df = extract_main_text(
        documents(spark, [(0, *case[:2]) for case in cases], SCHEMA)
    )
    assert {row.url: row.text for row in result_df.collect()} == {
        url: text for url, _, text in cases
    }


def reference_vote(pages: list[str]) -> tuple[list[int], list[int]]:
    """Return one host's boilerplate paths and top-voted content paths, assuming each page has a distinct article."""
    page_votes = list(map(main_text._compute_page_vote, pages))
    texts_by_path = defaultdict(list)
    for path, text in (entry for page_vote in page_votes for entry in page_vote[1]):
        texts_by_path[path].append(text)
    boilerplate_paths = {
        path
        for path, texts in texts_by_path.items()
        if len(set(texts)) == 1 and len(texts) >= max(3, len(pages) / 2)
    }
    vote_counts = Counter(
        next(path for path in page_vote[0] if path not in boilerplate_paths)
        for page_vote in page_votes
    )
    ranked_paths = sorted(
        (-count, path)
        for path, count in vote_counts.items()
        if count >= max(2, len(pages) / 10)
    )
    return sorted(boilerplate_paths), [path for _, path in ranked_paths]


def test_template_vote_matches_reference_with_multiple_and_tied_templates(spark):
    template_counts = {"tied": (4, 4, 4), "uneven": (25, 6, 2), "small": (2, 1, 0)}
    pages_by_host = {
        host: [
            f"<div class=t{'abc'[template]}><p>{prose(n, 30)}</div><div class=about>{LONG}</div>"
            for template, n_pages in enumerate(counts)
            for n in range(100 * template, 100 * template + n_pages)
        ]
        for host, counts in template_counts.items()
    }
    pages_df = spark.createDataFrame(
        [(host, page) for host in pages_by_host for page in pages_by_host[host]],
        "host string, html string",
    )
    actual = {
        row.host: (sorted(row.fixed), row.winners)
        for row in main_text.infer_host_templates(pages_df).collect()
    }
    assert actual == {
        host: reference_vote(pages) for host, pages in pages_by_host.items()
    }
    assert [len(actual[host][1]) for host in template_counts] == [3, 2, 1]


def test_malformed_html_preserves_word_order_without_duplicates(spark):
    rng = random.Random(0)
    tags = "a b p div td tr table li ul h1 h2 form article header span pre main".split()
    tag_formats = [
        "<{}>",
        "</{}>",
        "<{} class=ad>",
        "<{} class=text>",
        "<{} class=title>",
    ]
    pages = [
        "".join(
            f"{rng.choice(tag_formats).format(rng.choice(tags))} {n} "
            for n in range(40)
        )
        for _ in range(2000)
    ]
    rows = [(n, f"http://{n % 50}.example.org/", page) for n, page in enumerate(pages)]
    for row in extract_main_text(documents(spark, rows, SCHEMA)).collect():
        numbers = list(map(int, row.text.split()))
        assert numbers == sorted(set(numbers))


def test_handles_empty_input(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []


def test_sample_text_matches_article_element_blocks(spark, sample_dir):
    actual = collect_by_id(queries.page_texts(spark, sample_dir))
    for page in queries.read_corpus_table(spark, sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert actual[page.page_id].text == "\n\n".join(filter(None, blocks))
