"""Site profile: the hosts, markers, labels and defaults a crawl of one site needs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SiteProfile:
    # Hosts whose links are followed (subdomains included).
    domains: tuple[str, ...] = ("shelf.example.com",)
    # Substrings of a final URL that mean the site demanded a login.
    login_markers: tuple[str, ...] = ("login", "accounts.example.com")
    # Page text of a challenge instead of content: "captcha", "human check".
    challenge_markers: tuple[str, ...] = ("验证码", "人机验证")
    # Book id in a detail URL: anchored, https, trailing slash required.
    detail_url_pattern: str = r"^https://shelf\.example\.com/subject/([0-9]+)/"
    # Detail pages (and short index pages) under this many bytes are rejected.
    min_body_bytes: int = 1000
    # Statuses outside 2xx that a request tolerates, per request type.
    allowed_index: tuple[int, ...] = (302, 403, 404, 429)
    allowed_first_list: tuple[int, ...] = (302, 403, 404, 429)
    allowed_next_list: tuple[int, ...] = (403, 404)
    allowed_detail: tuple[int, ...] = (403, 404, 429)
    # Catalogue defaults when a page lacks a field.
    unknown_title: str = "未知标题"          # "unknown title"
    unknown_person: str = "未知"             # "unknown"
    fetch_error_title: str = "请求失败"      # "request failed"
    parse_error_title: str = "解析出错"      # "parse error"
    dns_error_text: str = "DNS解析失败"      # "DNS lookup failed"
    timeout_error_text: str = "请求超时"     # "request timed out"
    # Labels of the information block, by catalogue field.
    info_labels: dict = field(
        default_factory=lambda: {
            "publish_date": "出版年",
            "pages": "页数",
            "price": "定价",
            "binding": "装帧",
            "subtitle": "副标题",
            "original_title": "原作名",
            "isbn": "ISBN",
        }
    )
    publisher_label: str = "出版社"
    series_label: str = "丛书"
    author_label: str = "作者"
    translator_label: str = "译者"


BOOK_SITE = SiteProfile()
