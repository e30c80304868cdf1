"""Tests for main text extraction on synthetic pages, including deliberately malformed HTML."""

import math
import random
from dataclasses import dataclass, field

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfward.llm.main_text import composite_density, main_text, with_main_text
from tests.builders import values
from tests.llm.corpus import make_random_text, with_clashing_columns

ONE, TWO, THREE, FOUR = (make_random_text(seed, 40) for seed in range(4))
NAV_MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{make_random_text(10 + n, 90)}</p></div>"
    for n in range(6)
)


def make_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


PAGES = {
    "marked furniture": (
        f"""<html><head><title>Tab</title><style>p{{}}</style><script>x = "</p>"</script></head>
        <body><header><h1>Site</h1></header><nav>{NAV_MENU_HTML}</nav><div id="cookieNotice">{FOUR}</div>
        <article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad-slot">{THREE}</div>
        <form><label>Your address</label></form><p>{TWO}</p><p hidden>{FOUR}</p></article>
        <section class="comments">{COMMENTS_HTML}</section>
        <aside>{THREE}</aside><footer>{FOUR}</footer>""",
        ["Title", ONE, TWO],
    ),
    "nothing but density to go by": (
        f"""<div class="a">{NAV_MENU_HTML}</div><div class="b">We use cookies to improve this site.</div>
        <div class="c"><div class="d"><h1>Title</h1>{make_paragraphs(ONE, TWO, THREE)}</div>
        <div class="e">{NAV_MENU_HTML}<p>Our shop is open.</p></div></div>
        <div class="f">All rights reserved. <a href="/terms">Terms</a></div>""",
        ["Title", ONE, TWO, THREE],
    ),
    "comments that no class gives away": (
        f"""<div>{NAV_MENU_HTML}</div><div><h1>Title</h1>{make_paragraphs(*[ONE] * 9)}</div><div>{COMMENTS_HTML}</div>
        <div><h3>12 Kommentare</h3>{make_paragraphs(*[TWO] * 12)}</div>""",
        ["Title", *[ONE] * 9],
    ),
    "an article in two parts": (
        f"""<div>{NAV_MENU_HTML}</div><div><h1>Title</h1>
        <div class="part">{make_paragraphs(ONE, TWO, THREE)}</div>
        <div>{NAV_MENU_HTML}</div><div class="part">{make_paragraphs(FOUR, ONE)}</div></div>""",
        ["Title", ONE, TWO, THREE, FOUR, ONE],
    ),
    "a list of links within the article": (
        f'<div><p>{ONE} <a href="x">source</a></p>{NAV_MENU_HTML}{make_paragraphs(TWO, THREE)}</div>',
        [f"{ONE} source", TWO, THREE],
    ),
    "one unclosed paragraph": (
        f"<nav>{NAV_MENU_HTML}</nav><article><h1>T</h1><p><b>{ONE}<br></article><footer>{TWO}</footer>",
        ["T", ONE],
    ),
    "wrappers with misleading names": (
        f"""<form><div class="sidebar-left has-comments"><main>{make_paragraphs(ONE, TWO)}</main>
        <div class="sidebar">{THREE}</div></div></form>""",
        [ONE, TWO],
    ),
    "blocks, references and white space": (
        f"""<div><h2 id="comments">A &amp;amp; B</h2><p title='a>b'> x\n\t y<i>z</i>&nbsp;&#x1F600;
        &lt;p&gt; 1 < 2<!-- <p>no</p> --><P>{ONE}<ul><li>first<li>second</ul></span>
        <table><tr><td>left<td>right</table>after</div>""",
        [
            "A &amp; B",
            "x yz 😀 <p> 1 < 2",
            ONE,
            "first",
            "second",
            "left",
            "right",
            "after",
        ],
    ),
    "a furniture word in the article's own class": (
        f"""{NAV_MENU_HTML}<article class="post comments-open"><h2>Title</h2>{make_paragraphs(ONE, TWO)}</article>
        <div class="comments">{COMMENTS_HTML}</div><p>All rights reserved.</p>""",
        ["Title", ONE, TWO],
    ),
    "a furniture word on a wrapper": (
        f"""{NAV_MENU_HTML}<div class="content-sidebar-wrap"><div><h2>Title</h2>{make_paragraphs(ONE, TWO)}</div>
        <div class="sidebar"><h3>About</h3>{make_paragraphs(THREE, FOUR, THREE)}</div></div>""",
        ["Title", ONE, TWO],
    ),
    "a form around the whole page": (
        f"""<form>{NAV_MENU_HTML}<div><h2>Title</h2>{make_paragraphs(ONE, TWO)}</div>
        <div id="footer">{THREE}</div></form>""",
        ["Title", ONE, TWO],
    ),
    "sections named like furniture": (
        f"""{NAV_MENU_HTML}<article><header><h2>Title</h2></header><p>{ONE}</p>
        <section id="social-policy"><p>{TWO}</p></section><div id="related-work">{THREE}</div>
        <section class="market-share"><h3>Shares</h3><p>{FOUR}</p></section>
        <div class="social-share">Tell your friends</div></article>""",
        ["Title", ONE, TWO, THREE, "Shares", FOUR],
    ),
    "a table's header row": (
        f"""<article><h1>Title</h1><p>{ONE}</p>
        <table><tr class="header"><th>Year<th>Units<tr><td>2026<td>7</table></article>""",
        ["Title", ONE, "Year", "Units", "2026", "7"],
    ),
    "a short article above long unmarked comments": (
        f"{NAV_MENU_HTML}<div><h2>Title</h2><p>{make_random_text(5, 12)}</p></div><div>{COMMENTS_HTML}</div>",
        ["Title", make_random_text(5, 12)],
    ),
    "unmarked comments without names": (
        f"{NAV_MENU_HTML}<div><h1>Title</h1><p>{ONE}</p></div><div>{f'<div><p>{TWO}</p></div>' * 5}</div>",
        ["Title", ONE],
    ),
    "an advert within a paragraph, and highlighted code": (
        f"""<div><p>{ONE} <span class="advert">Buy now</span> {TWO}</p>
        <pre><span class="comment"># a remark</span></pre></div>""",
        [f"{ONE} {TWO}", "# a remark"],
    ),
    "steps that look like a thread": (
        f"{NAV_MENU_HTML}<div><h1>Title</h1><p>{ONE}</p>{f'<div><b>Step</b><p>{TWO}</p></div>' * 3}</div>",
        ["Title", ONE, *["Step", TWO] * 3],
    ),
    "one character": (
        f"<nav>{NAV_MENU_HTML}</nav><p>a</p><footer>{ONE}</footer>",
        ["a"],
    ),
    "plain text": ("  just   words ", ["just words"]),
    "no article": (
        f'<div>{NAV_MENU_HTML}</div><div class="ad">{ONE}</div><article></article>',
        [],
    ),
    "an unclosed script": (f"<p>{ONE}</p><script>{TWO}", [ONE]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    markup, expected_blocks = PAGES[name]
    assert main_text(markup) == "\n\n".join(expected_blocks)


def test_composite_density_matches_formula():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 4, 50, 1, 0.1) == pytest.approx(
        50 * math.log(16, base)
    )
    assert composite_density(200, 4, 200, 4, 0.1) == 0


@dataclass(eq=False)
class Node:
    """DOM node of a randomly generated page, with text density metrics computed recursively."""

    tag: str
    parent: "Node | None"
    text: str = ""
    children: list["Node"] = field(default_factory=list)

    def nodes(self):
        return [self, *(node for child in self.children for node in child.nodes())]

    def path(self):
        return [self, *(self.parent.path() if self.parent else [])]

    def markup(self):
        inner_html = self.text + "".join(child.markup() for child in self.children)
        return f'<{self.tag} href="/" class="c{id(self)}"> {inner_html} </{self.tag}>'

    def chars(self, tag=None):
        return sum(len(node.text) for node in self.nodes() if tag in (None, node.tag))

    def density(self):
        body = self.path()[-1]
        descendants = self.nodes()[1:]
        n_links = sum(node.tag == "a" for node in descendants)
        page_link_ratio = body.chars("a") / body.chars()
        return composite_density(
            self.chars(), len(descendants), self.chars("a"), n_links, page_link_ratio
        )

    def density_sum(self):
        return sum(child.density() for child in self.children) or self.density()

    def richest(self):
        return max(
            [*(child.richest() for child in self.children), self], key=Node.density_sum
        )


def make_random_tree(rng, parent=None, depth=4):
    if parent and (not depth or rng.random() < 0.5):
        tag, max_words = rng.choice([("p", 40), ("a", 12)])
        return Node(
            tag,
            parent,
            make_random_text(rng.getrandbits(32), rng.randint(1, max_words)),
        )
    node = Node("div" if parent else "body", parent)
    node.children = [
        make_random_tree(rng, node, depth - 1) for _ in range(rng.randint(1, 4))
    ]
    return node


def reference_main_text(body):
    main_node = next(node for node in body.richest().path() if node.children)
    threshold = min(node.density() for node in main_node.path())

    def find_content_siblings(node):
        for child in node.children * (node is not main_node):
            if child is not main_node and child.density() >= threshold:
                best = child.richest()
                nested_density = sum(
                    part.density() for part in best.children if part.children
                )
                is_dense = 2 * best.density_sum() >= main_node.density_sum()
                if (
                    best.parent is main_node.parent
                    and is_dense
                    and 2 * nested_density < best.density_sum()
                ):
                    yield best
                yield from find_content_siblings(child)

    def collect_texts(node, in_content):
        is_link_list = node.children and 4 * node.chars("a") > 3 * node.chars()
        is_content = (
            node in content_roots
            or in_content
            and not (is_link_list and node.density() < threshold)
        )
        return [node.text] * is_content + [
            t for child in node.children for t in collect_texts(child, is_content)
        ]

    content_roots = [main_node, *find_content_siblings(body)] if threshold else []
    return " ".join(collect_texts(body, False))


def test_matches_recursive_reference_on_random_trees():
    n_partial_extractions = 0
    for seed in range(200):
        body = make_random_tree(random.Random(seed))
        expected_words = reference_main_text(body).split()
        assert main_text(body.markup()).split() == expected_words
        n_partial_extractions += (
            0
            < len(expected_words)
            < sum(len(node.text.split()) for node in body.nodes())
        )
    assert n_partial_extractions > 50


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + ONE + "</b>" * 20_000) == ONE
    assert main_text(make_paragraphs(*[ONE] * 20_000)) == "\n\n".join([ONE] * 20_000)
    assert main_text("a&#" + "9" * 5000 + ";") == "a�"


HTML_FRAGMENTS = """< > </ <p> </p> <div <a href= " ' = &# &amp ; <!-- --> <script> <svg/> <li> <h1> x
    <article> <main> <nav> </nav>""".split()


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])))
def test_normalises_block_whitespace_for_arbitrary_markup(fragments):
    for block in main_text("".join(fragments)).split("\n\n"):
        assert block == " ".join(block.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p>a", "old"),
        (None, "<p>a", "old"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    extracted = with_main_text(pages)
    assert extracted.columns == pages.columns
    assert values(extracted, "page_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
    ]
    assert with_main_text(pages.limit(0)).isEmpty()
