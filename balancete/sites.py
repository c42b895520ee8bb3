"""Source website configuration and URL builders for the fetcher."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    encode,
    format_string,
    lit,
    translate,
    upper,
    when,
)

# The exchange expects base64-encoded JSON at the end of the path, so changing key order or quoting changes the URL.
_LISTING_ARGUMENTS = '{"language":"%s","pageNumber":%d,"pageSize":%d}'
_INDEX_ARGUMENTS = '{"codeCVM":%d,"language":"%s","status":true,"year":%d}'
_DETAIL_ARGUMENTS = '{"codeCVM":"%d","language":"%s"}'


@dataclass(frozen=True)
class Sites:
    """Base URLs and page settings. The same URL prefixes are used to classify landed responses."""

    listing: str = "https://exchange.example/listing/"
    index: str = "https://exchange.example/reports/"
    detail: str = "https://exchange.example/detail/"
    ticker: str = "https://quotes.example/symbols/"
    regulator: str = "https://filings.example/"
    filing_page: str = "https://filings.example/filing?"
    statement_page: str = "https://filings.example/statement?"
    language: str = "pt-br"
    page_size: int = 100
    logo_class: str = "logo xlarge"

    def listing_url(self, page: Column) -> Column:
        """Build the URL for one page of the exchange's company listing."""
        return _encoded_url(
            self.listing,
            _LISTING_ARGUMENTS,
            lit(self.language),
            page,
            lit(self.page_size),
        )

    def index_url(self, code_cvm: Column, year: Column) -> Column:
        """Build the URL for a company's filing index for the given year."""
        return _encoded_url(
            self.index, _INDEX_ARGUMENTS, code_cvm, lit(self.language), year
        )

    def detail_url(self, code_cvm: Column) -> Column:
        """Build the URL for a company's detail record on the exchange."""
        return _encoded_url(
            self.detail, _DETAIL_ARGUMENTS, code_cvm, lit(self.language)
        )

    def ticker_url(self, ticker: Column) -> Column:
        """Build the URL for the quote page containing a ticker's logo."""
        return concat(lit(self.ticker), upper(ticker))

    def lookup_kind(self, url: Column) -> Column:
        """Classify a URL by prefix as ``index``, ``detail``, ``ticker`` or ``other``."""
        return (
            when(url.startswith(self.index), "index")
            .when(url.startswith(self.detail), "detail")
            .when(url.startswith(self.ticker), "ticker")
            .otherwise("other")
        )


def _encoded_url(base_url: str, template: str, *arguments: Column) -> Column:
    encoded = base64(encode(format_string(template, *arguments), "UTF-8"))
    # Spark wraps base64 output at 76 characters, so strip the line breaks.
    return concat(lit(base_url), translate(encoded, "\r\n", ""))


DEFAULT_SITES = Sites()
