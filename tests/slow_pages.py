"""Unoptimized reference page parser that uses a full element tree to verify the Spark jobs."""

import re
from collections import defaultdict
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html.parser import HTMLParser
from operator import itemgetter
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        implied_end_tags = {
            "p": "p",
            "li": "li",
            "td": "td th",
            "th": "td th",
            "tr": "td th tr",
        }
        while self.open[-1].tag in implied_end_tags.get(tag, "").split():
            self.open.pop()
        if tag in ("div", "h1", "ol", "ul", "table"):
            self.handle_endtag("p")
        element = SubElement(
            self.open[-1], tag, {key: value or "" for key, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        element = self.open[-1]
        if len(element):
            element[-1].tail = (element[-1].tail or "") + data
        elif element.tag not in ("script", "style"):
            element.text = (element.text or "") + data


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def select(root: Element, selector: str) -> list[Element]:
    """Return elements matching a descendant selector of `tag`, `.class` or `tag.class` steps."""
    matches = [root]
    for step in selector.split():
        tag, _, name = step.partition(".")
        descendants = {
            e for match in matches for e in match.iter(tag or None) if e is not match
        }
        matches = [
            e
            for e in root.iter()
            if e in descendants and name in ["", *e.get("class", "").split()]
        ]
    return matches


def text(element: Element | None) -> str | None:
    return None if element is None else " ".join("".join(element.itertext()).split())


def nth(items: list, index: int = 0, default=None):
    return items[index] if len(items) > index else default


def _parse_decimal(digits: str) -> Decimal:
    try:
        return Decimal(digits)
    except InvalidOperation:
        return Decimal(0)


def _parse_price(shown: str | None) -> int | None:
    digits = "".join(re.findall("[0-9]", shown or ""))
    return int(digits) if 1 <= len(digits) <= 13 else None


class Page:
    """A parsed product page. Public methods return the columns of the query of the same name."""

    def __init__(self, html: str | None):
        self.root = parse_html(html)
        self.specs = [
            (text(header), cells[0])
            for row in self.root.iter()
            for position, header in enumerate(row)
            if header.tag == "th"
            and (cells := [c for c in row[position:] if c.tag == "td"])
        ]
        self.blocks = select(self.root, "div.product-view-sa-supplier")
        self.raw = self.extract_product_fields()

    def _first(self, selector: str) -> Element | None:
        return nth(select(self.root, selector))

    def _cell(self, label: str) -> Element:
        return nth(
            [cell for header, cell in self.specs if label in header], 0, Element("td")
        )

    def _found_price(self) -> int:
        legacy_elements = [
            self._first(".price-original .price"),
            self._first(".price .current-price"),
            self._first(".product-price .price"),
            self.root.find(".//*[@data-price]"),
            self._first(".price-box .price"),
        ]
        fallbacks = [
            text(e) or e.get("data-price") for e in legacy_elements if e is not None
        ]
        price = nth(
            list(filter(None, map(_parse_price, self.raw["price_texts"] + fallbacks))),
            0,
            0,
        )
        return price * 1000 if price < 1000 else price

    def extract_product_fields(self) -> dict:
        def get_first_text(element: Element) -> str:
            return nth(
                list(filter(None, [element.text, *[c.tail for c in element]])), 0, ""
            )

        image_attrs = nth([img.attrib for img in select(self.root, "img.p-img")], 0, {})
        divs = self.root.iter("div")
        ratings = [
            div
            for div in divs
            if any("/5" in text(span) for span in div.findall("span"))
        ]
        currency_texts = [
            text(element)
            for element in select(self.root, ".")
            if "đ" in get_first_text(element)
        ]
        return {
            "title": text(self._first("h1")),
            "breadcrumbs": [
                text(crumb) for crumb in select(self.root, ".breadcrumb li a")
            ],
            "spec_labels": [label for label, _ in self.specs],
            "spec_values": [text(cell) for _, cell in self.specs],
            "price_texts": [
                value for value in currency_texts if re.search("[0-9][0-9]", value)
            ],
            "party_blocks": [text(block) for block in self.blocks],
            "image_src": image_attrs.get("src"),
            "image_data_src": image_attrs.get("data-src"),
            "rating_text": text(nth(ratings)),
            "sold_text": text(self._first("div.product-view-qty-num")),
        }

    def resolve_prices(self) -> dict:
        def get_price(id_prefix: str) -> int:
            spans = select(self.root, "span.price")
            price = _parse_price(
                text(nth([s for s in spans if s.get("id", "").startswith(id_prefix)]))
            )
            return self._found_price() if price is None else price

        percent = "".join(
            re.findall("[0-9-]", text(self._first("span.discount-percent")) or "")
        )
        return {
            "price_found": self._found_price() > 0,
            "original_price": get_price("old-price-"),
            "discount_price": get_price("product-price-"),
            "discount_percent": _parse_decimal(percent),
        }

    def normalize_specs(self) -> dict:
        def get_spec(label: str) -> str:
            return text(self._cell(label).find(".//div")) or text(self._cell(label))

        def get_int_spec(label: str) -> int:
            number = int(get_spec(label)) if get_spec(label).isdigit() else 0
            return number if number < 2**31 else 0

        weight = _parse_decimal("".join(re.findall("[0-9.]", get_spec("Trọng lượng"))))
        kilograms = weight / 1000 if weight > 10 else weight
        return {
            "publish_year": get_int_spec("Năm XB"),
            "page_count": get_int_spec("Số trang"),
            "weight": kilograms.quantize(Decimal("0.001"), ROUND_HALF_UP),
            "dimensions": get_spec("Kích Thước Bao Bì"),
        }

    def resolve_categories(self) -> dict:
        crumbs = self.raw["breadcrumbs"]
        legacy_crumbs = [
            text(e)
            for e in select(self.root, ".breadcrumb .")
            if e.tag in ("a", "span")
        ]
        return {
            "category_1": "Sách trong nước",
            "category_2": nth(crumbs, 1, ""),
            "category_3": (
                " - ".join(crumbs[2:]) if len(crumbs) == 4 else nth(crumbs, 2, "")
            ),
            "legacy_category_2": nth(legacy_crumbs, 1, ""),
            "legacy_category_3": nth(legacy_crumbs, 2, ""),
        }

    def resolve_parties(self) -> dict:
        spans = [
            [text(span) for span in block.iter("span")]
            for block in reversed(self.blocks)
        ]
        parties = [(texts[0].lower(), texts[1]) for texts in spans if len(texts) > 1]
        suppliers = [name for label, name in parties if "nhà cung cấp" in label]
        for block in self.blocks[:1]:
            suppliers += [text(link) for link in block.iter("a")]
            suppliers.append(text(block).replace("Nhà cung cấp:", "").strip())
        publishers = [
            name
            for label, name in parties
            if "nhà xuất bản" in label and "cung cấp" not in label
        ]
        return {
            "author": text(self._cell("Tác giả")),
            "publisher": nth(publishers, 0, text(self._cell("Nhà xuất bản"))),
            "supplier": nth(suppliers, 0, ""),
        }

    def resolve_cover_image(self) -> dict:
        if self._first("img.p-img") is None:
            return {"url_img": ""}
        is_lazy_loaded = "placeholder" in (self.raw["image_src"] or "placeholder")
        return {
            "url_img": self.raw["image_data_src" if is_lazy_loaded else "image_src"]
        }

    def normalize_rating(self) -> dict:
        if self.raw["rating_text"] is None:
            return {"rating": 0}
        scores = re.findall(r"([0-9]+[.,][0-9]+|[0-9]+) ?/ ?5", self.raw["rating_text"])
        bars = select(self.root, ".rating-box .rating")
        style = nth([bar.get("style", "") for bar in bars], 0, "")
        ratings = [Decimal(score.replace(",", ".")) for score in scores]
        ratings += [
            Decimal(width) / 20 for width in re.findall("width: *([0-9]+)%", style)
        ]
        return {
            "rating": nth(ratings, 0, Decimal(0)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        }

    def normalize_sold_count(self) -> dict:
        matches = re.findall(
            r"đã bán ?([0-9.,]+)(k\+|k|)", self.raw["sold_text"] or "", re.I
        )
        count_text, suffix = nth(matches, 0, ("", ""))
        unscaled_count = int(_parse_decimal(re.sub("[.,]", "", count_text)))
        scaled_count = int(_parse_decimal(count_text.replace(",", ".")) * 1000)
        return {
            "sold_count": count_text + suffix if "+" in suffix else count_text,
            "sold_count_numeric": scaled_count if "+" in suffix else unscaled_count,
            "units_bare_k": scaled_count if suffix else unscaled_count,
        }

    def status(self) -> str:
        if self.raw["title"] is None:
            return "no_title"
        return "accepted" if self._found_price() else "no_price"

    def listing(self) -> dict:
        fields = {
            "title": self.raw["title"],
            "language": "Tiếng Việt",
            "rating_count": 0,
        }
        fields |= (
            self.resolve_prices() | self.normalize_specs() | self.resolve_categories()
        )
        fields |= (
            self.resolve_parties()
            | self.resolve_cover_image()
            | self.normalize_rating()
        )
        return (
            fields | self.normalize_sold_count() if self.status() == "accepted" else {}
        )

    def legacy_listing(self) -> dict:
        categories = self.resolve_categories()
        cover_urls = [
            image.get("src", "") for image in select(self.root, ".product-image img")
        ]
        return {
            "title": self.raw["title"],
            "author": text(self._cell("Tác giả")),
            "publisher": text(self._cell("Nhà xuất bản")),
            "category_2": categories["legacy_category_2"],
            "category_3": categories["legacy_category_3"],
            "original_price": self._found_price(),
            "discount_price": self._found_price(),
            "url_img": nth(cover_urls, 0, ""),
        }


class Crawl:
    """Sequential replay of a crawl from stored list and product pages."""

    def __init__(self, list_pages: list[dict], product_pages: list[dict]):
        self.fetches = sorted(product_pages, key=lambda fetch: fetch["fetch_id"])
        self.latest = {(fetch["run_id"], fetch["url"]): fetch for fetch in self.fetches}
        for fetch in self.fetches:
            fetch["page"] = Page(fetch["html"])

        self.lists = sorted(list_pages, key=itemgetter("run_id", "page_no", "list_id"))
        for page in self.lists:
            items = select(parse_html(page["html"]), ".item-inner")
            hrefs = [
                a.get("href", "").strip()
                for item in items
                for a in select(item, "a")[:1]
            ]
            links = [urljoin(page["url"], href) for href in hrefs if href]
            page["items"] = len(items)
            page["links"] = [link for link in links if "flashsale" not in link.lower()]

    def walk(self, known: set | None = None) -> Iterator[tuple[dict, dict[int, dict]]]:
        """Yield each visited list page and its accepted fetches, keyed by link number.

        If `known` is given, skip those URLs and any already seen in the same run.
        """
        stopped_runs, seen_urls = set(), defaultdict(set)
        for page in self.lists:
            run_id, accepted = page["run_id"], {}
            if run_id in stopped_runs:
                continue
            for link_no, url in enumerate(page["links"], 1):
                fetch = self.latest.get((run_id, url))
                should_skip = known is not None and (
                    url in known or url in seen_urls[run_id]
                )
                if fetch and not should_skip and fetch["page"].status() == "accepted":
                    accepted[link_no] = fetch
                seen_urls[run_id].add(url)
            yield page, accepted
            if page["items"] and not accepted:
                stopped_runs.add(run_id)
