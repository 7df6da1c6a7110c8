"""Selectors and labels for each field on the shop's pages. Override them when the markup changes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from shelfmart.extraction.markup import Selector


@dataclass(frozen=True)
class ListLayout:
    """List page layout: the selector for each book and the keyword used to exclude links."""

    item: Selector = Selector(".item-inner")
    excluded_word: str = "flashsale"


@dataclass(frozen=True)
class ProductLayout:
    """Product page layout: selectors, labels and constants shared by all listings."""

    title: Selector = Selector("h1")
    crumbs: Selector = Selector(".breadcrumb li a")
    prices: Selector = Selector("*", lead="đ")
    # Fallback selectors for legacy price markup, in priority order.
    price_fallbacks: tuple[str, ...] = (
        ".price-original .price",
        ".price .current-price",
        ".product-price .price",
        "[data-price]",
        ".price-box .price",
    )
    current_price: Selector = Selector("span.price[id^=product-price-]")
    old_price: Selector = Selector("span.price[id^=old-price-]")
    percent: Selector = Selector("span.discount-percent")
    parties: Selector = Selector("div.product-view-sa-supplier")
    image: Selector = Selector("img.p-img", attributes=("src", "data-src"))
    score: Selector = Selector("span", containing="/5", parent="div")
    rating_bar: Selector = Selector(".rating-box .rating", attributes=("style",))
    counter: Selector = Selector("div.product-view-qty-num")

    # Selectors the legacy crawler uses instead of `crumbs` and `image`.
    legacy_crumb_links: Selector = Selector(".breadcrumb a")
    legacy_crumb_spans: Selector = Selector(".breadcrumb span")
    legacy_image: Selector = Selector(".product-image img", attributes=("src",))

    # Labels in the specification table, the supplier/publisher blocks and the sales counter.
    author_label: str = "Tác giả"
    publisher_label: str = "Nhà xuất bản"
    supplier_label: str = "Nhà cung cấp"
    year_label: str = "Năm XB"
    weight_label: str = "Trọng lượng"
    size_label: str = "Kích Thước Bao Bì"
    pages_label: str = "Số trang"
    sold_label: str = "Đã bán"

    # The crawl only covers the domestic books category.
    root_category: str = "Sách trong nước"
    language: str = "Tiếng Việt"


LIST_LAYOUT = ListLayout()
PRODUCT_LAYOUT = ProductLayout()


@dataclass(frozen=True)
class ShopLayout:
    """Layouts for a shop's list pages and product pages."""

    lists: ListLayout = LIST_LAYOUT
    products: ProductLayout = PRODUCT_LAYOUT

    def changed(self, overrides: Mapping[str, Any]) -> Self:
        """Return a copy with field overrides, as parsed from JSON, applied to either page layout.

        A selector override is either a CSS string or a mapping of the selector fields to change.
        """
        if (
            unknown_fields := overrides.keys()
            - vars(self.lists).keys()
            - vars(self.products).keys()
        ):
            raise ValueError(f"Unknown layout fields: {sorted(unknown_fields)}")

        def apply_overrides(
            layout: ListLayout | ProductLayout,
        ) -> ListLayout | ProductLayout:
            names = overrides.keys() & vars(layout).keys()
            return replace(
                layout,
                **{
                    n: _coerce_override(getattr(layout, n), overrides[n]) for n in names
                },
            )

        return replace(
            self,
            lists=apply_overrides(self.lists),
            products=apply_overrides(self.products),
        )


def _coerce_override(
    current: Selector | tuple | str, override: Any
) -> Selector | tuple | str:
    if isinstance(current, Selector):
        return (
            replace(current, css=override)
            if isinstance(override, str)
            else replace(current, **override)
        )
    return tuple(override) if isinstance(override, list) else override


SHOP_LAYOUT = ShopLayout()
