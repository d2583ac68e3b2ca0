"""Labelled pages for training the main-text model.

Pages are put together from the elements that web sites use for an article, for what
surrounds it and for the frames around both.  Every element that starts a new part
names it in ``data-part``; those inside belong to the same part unless they name
another.  The words are invented; only the markup and the shape of the text matter.
"""

from __future__ import annotations

import random

FRAME, MAIN, REST = "frame", "main", "rest"

#: Elements, with class or id names, that hold the article; the usual ones come several times.
MAIN_PARTS = """article; article; article; article; article; article; main; main; main; section article; div content; div post content; div entry content;
article post; div article body; div story body; div main content; div text; div post body;
main content; div article; td content; section content; div entry; div story; div page content;
div; div; div; div; section"""
#: Elements that hold menus, notices, adverts, forms, comments and the like.
REST_PARTS = """nav; header; footer; aside; form; nav menu; ul menu; div nav; div navbar; div navigation;
div breadcrumb; div breadcrumbs; div header; div banner; div masthead; div topbar; div footer;
div copyright; div legal; aside sidebar; div sidebar; div side; div widget; div related; div recommended;
section related; div popular; div trending; div newsletter; div subscribe; div signup; div cookie;
div cookie notice; div consent; div notice; div alert; div warning; div popup; div modal; div overlay;
div ad; div ads; div advert; div advertisement; aside ad; div sponsored; div sponsor; div promo; div share;
div social; div comments; section comments; div comment; ol comment list; li comment; div respond;
div replies; div reply; div discussion; div reader comments; div pagination; div pager; div login;
form search; div search; div toolbar; div tags; div author bio; div disclaimer; button; dialog; menu"""
FRAME_PARTS = """div wrapper; div container; div page; div site; div row; div col; div layout; div grid;
div; div outer; div inner; div wrap; table; div app; div root; div body"""


def _choose(rng: random.Random, names: str) -> tuple[str, str]:
    tag, *words = rng.choice(names.split(";")).split()
    if not words:
        return tag, ""
    return tag, f' {rng.choice(["class", "class", "id"])}="{rng.choice("- _")[0].join(words)}"'


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 9)))
                    for _ in range(rng.randrange(least, most)))


def _prose(rng: random.Random) -> str:
    if rng.random() < 0.3:  # articles have short paragraphs too
        return _words(rng, 1, 8) + rng.choice([".", ""])
    return " ".join(_words(rng, 4, 20).capitalize() + "." for _ in range(rng.randrange(1, 8)))


def _main(rng: random.Random) -> str:
    blocks = [f"<h1>{_words(rng, 2, 12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randrange(1, 9)):
        kind = rng.random()
        if kind < 0.5:
            blocks.append(f"<p>{_prose(rng)}</p>")
        elif kind < 0.55:  # further reading is part of an article
            blocks.append("<ul>" + "".join(f"<li><a href='#'>{_words(rng, 1, 9)}</a></li>"
                                           for _ in range(rng.randrange(2, 6))) + "</ul>")
        elif kind < 0.92:
            outer, inner = rng.choice([
                ("ul", "li"), ("ul", "li"), ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("figure", "figcaption"), ("div", "p"),
                ("section", "p"), ("section", "h2"), ("dl", "dd"), ("tr", "td"), ("div", "pre"),
                ("div", "h3")])
            own = "".join(f"<{inner}>{_prose(rng)}</{inner}>" for _ in range(rng.randrange(1, 5)))
            blocks.append(f"<{outer}>{own}</{outer}>")
        else:
            blocks.append(_rest(rng))
    return "".join(blocks)


def _rest(rng: random.Random) -> str:
    tag, attributes = _choose(rng, REST_PARTS)
    kind = rng.random()
    if kind < 0.25:
        own = "<ul>" + "".join(f"<li><a href='#'>{_words(rng, 1, 4)}</a></li>"
                               for _ in range(rng.randrange(2, 8))) + "</ul>"
    elif kind < 0.32:
        own = " | ".join(f"<a href='#'>{_words(rng, 1, 4)}</a>" for _ in range(rng.randrange(1, 6)))
    elif kind < 0.4:
        own = _words(rng, 1, 15)
    else:  # comments and notices are prose, like the article
        own = "".join(f"<{t}>{_prose(rng)}</{t}>" for t in rng.choices(
            ["p", "p", "p", "p", "div", "h3", "li"], k=rng.randrange(1, 7)))
    return f'<{tag}{attributes} data-part="{REST}">{own}</{tag}>'


def _whole(rng: random.Random, body: str) -> str:
    """The page of a body; the outermost element may be missing."""
    return f'<html data-part="{FRAME}">{body}</html>' if rng.random() < 0.8 else body


def labelled_page(rng: random.Random) -> str:
    """One page; some have no element around the article."""
    tag, attributes = _choose(rng, MAIN_PARTS)
    main = f'<{tag}{attributes} data-part="{MAIN}">{_main(rng)}</{tag}>'
    if rng.random() < 0.2:
        main = "".join(f'<{t} data-part="{MAIN}">{_prose(rng)}</{t}>'
                       for t in ["h1", *"p" * rng.randrange(1, 9)])
    elif rng.random() < 0.2:  # or a page that is little more than text
        return _whole(rng, f'<body data-part="{MAIN}">{_prose(rng)}{_main(rng) * rng.randrange(2)}</body>')
    page = "".join([*(_rest(rng) for _ in range(rng.randrange(4))), main,
                    *(_rest(rng) for _ in range(rng.randrange(4)))])
    for _ in range(rng.randrange(3)):
        tag, attributes = _choose(rng, FRAME_PARTS)
        page = f'<{tag}{attributes} data-part="{FRAME}">{page}</{tag}>'
    return _whole(rng, f'<body data-part="{FRAME}">{page}</body>')


def labelled_pages(count: int = 1500, seed: int = 1) -> list[str]:
    """The training pages."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
