"""URL builders for the catalog API. The URLs never include the API key, so are safe to store."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

ENDPOINT = "games"


def page_url(
    base_url: Column | str, page: Column | str, page_size: Column | str
) -> Column:
    """Build the URL of a listing page."""
    return concat(
        base_url, lit(f"{ENDPOINT}?page="), page, lit("&page_size="), page_size
    )


def detail_url(base_url: Column | str, game_id: Column | str) -> Column:
    """Build the URL of a game's detail record."""
    return concat(base_url, lit(f"{ENDPOINT}/"), game_id)
