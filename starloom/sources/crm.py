"""Client for the CRM REST API."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

import requests

from starloom.model import Entity
from starloom.sources.pages import PAGE_SIZE

log = logging.getLogger(__name__)

# A callable that sends one HTTP request, compatible with `requests.request`.
RequestSender = Callable[..., requests.Response]

# API endpoints for authentication and for listing each entity.
LOGIN_PATH = "/api/v2/Account"
LISTING_PATHS = {
    "contacts": "/api/v2/Contacts",
    "customers": "/api/v2/Customers",
    "products": "/api/v2/Products",
    "sale_orders": "/api/v2/SaleOrders",
    "stocks": "/api/v2/Stocks",
}
# Query parameters for full pages sorted by modification time, descending.
NEWEST_FIRST_PARAMS = {
    "pageSize": PAGE_SIZE,
    "orderBy": "modified_date",
    "isDescending": True,
}


class CrmError(RuntimeError):
    """Raised when the CRM rejects a request or returns an invalid page."""


@dataclass(frozen=True)
class CrmConfig:
    """CRM connection settings: base URL, timeout, retry policy and delay between pages."""

    base_url: str
    attempts: int = 3
    timeout_seconds: float = 30
    retry_seconds: float = 2
    page_seconds: float = 0.1
    send: RequestSender = requests.request

    def log_in(self, client_id: str, client_secret: str) -> CrmSession:
        credentials = {"client_id": client_id, "client_secret": client_secret}
        _, body = self.request("POST", LOGIN_PATH, json=credentials)
        match json.loads(body or "null"):
            case {"success": True, "data": str(token)}:
                return CrmSession(
                    self, {"Authorization": f"Bearer {token}", "Clientid": client_id}
                )
            case {"error_message": str(reason)}:
                raise CrmError(f"The login was refused: {reason}")
        raise CrmError("The login was refused")

    def request(
        self,
        method: str,
        path: str,
        is_valid: Callable[[str], bool] = bool,
        **kwargs: object,
    ) -> tuple[int, str | None]:
        """Send a request and return the attempt count and the first valid body (None on failure).

        Retries on connection errors, HTTP 429 and 5xx responses, and bodies that cannot be decoded
        or fail `is_valid`.
        """
        url = self.base_url.rstrip("/") + path
        for attempt in range(1, self.attempts + 1):
            time.sleep(self.retry_seconds if attempt > 1 else 0)
            try:
                response = self.send(
                    method, url, timeout=self.timeout_seconds, **kwargs
                )
                body = response.content.decode()
            except (requests.RequestException, UnicodeDecodeError) as error:
                log.warning("%s %s failed with %r", method, url, error)
                continue
            if response.ok and is_valid(body):
                return attempt, body
            log.warning(
                "%s %s gave status %d and %.200r",
                method,
                url,
                response.status_code,
                body,
            )
            if 400 <= response.status_code < 500 and response.status_code != 429:
                break
        return attempt, None


@dataclass(frozen=True)
class CrmSession:
    """An authenticated session. Holds the token but not the secret, so it can go to executors."""

    crm: CrmConfig
    headers: dict[str, str] = field(repr=False)

    def fetch_page(
        self, entity: Entity, page_no: int, is_valid: Callable[[str], bool]
    ) -> tuple[int, str | None]:
        """Fetch one page from an entity's list endpoint; see `CrmConfig.request`."""
        params = {"page": page_no, **NEWEST_FIRST_PARAMS} if entity.incremental else {}
        path = LISTING_PATHS[entity.name]
        return self.crm.request(
            "GET", path, is_valid, headers=self.headers, params=params
        )
