"""Single requests to the accounting API and its token service. This code runs inside tasks."""

from __future__ import annotations

import base64
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz

from ledgerspark.feeds import PAGE_NUMBER_PARAM, PAGE_SIZE_PARAM, PaginationConfig
from ledgerspark.functions.documents import LIST_FIELDS

INITIAL_BACKOFF_SECONDS = 1
MAX_BACKOFF_SECONDS = 10
MAX_RETRY_AFTER_SECONDS = 300


@dataclass(frozen=True)
class Request:
    """A GET with query ``parameters``, or a POST if there is a ``form``."""

    url: str
    authorization: str = field(repr=False)
    parameters: Mapping[str, object] = field(default_factory=dict)
    form: Mapping[str, str] | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Response:
    """What came of one try: a status and a body, or the ``erro`` of the transport."""

    http_status: int | None = None
    body: str | None = field(default=None, repr=False)
    erro: str | None = None
    retry_after: str | None = None

    @property
    def is_transient(self) -> bool:
        return (
            self.http_status is None
            or self.http_status == 429
            or self.http_status >= 500
        )

    def requested_wait(self) -> float:
        """The seconds that the server asked to be left alone for, as a number or up to a date."""
        asked = (self.retry_after or "").strip()
        if asked.isdecimal():
            return int(asked)
        until = parsedate_tz(asked)
        return mktime_tz(until) - time.time() if until else 0

    def content(self) -> object:
        """The parsed body of a successful answer; ``None`` for anything else."""
        if self.http_status is None or self.http_status >= 400:
            return None
        try:
            return json.loads(self.body or "")
        except (ValueError, RecursionError):
            return None

    def record_count(self) -> int:
        """The length of the body's record list, by the rule of ``envelope_records``."""
        content = self.content()
        candidates = [content]
        if isinstance(content, dict):
            candidates = [*map(content.get, LIST_FIELDS), *content.values()]
        return next((len(value) for value in candidates if isinstance(value, list)), 0)


Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over HTTP. Tokens are not passed on if the server redirects."""

    timeout_seconds: float = 30.0

    def __call__(self, request: Request) -> Response:
        query = urllib.parse.urlencode(request.parameters)
        outgoing = urllib.request.Request(
            f"{request.url}?{query}" if query else request.url,
            data=(
                urllib.parse.urlencode(request.form).encode() if request.form else None
            ),
            headers={"Accept": "application/json"},
        )
        outgoing.add_unredirected_header("Authorization", request.authorization)
        try:
            try:
                response = urllib.request.urlopen(
                    outgoing, timeout=self.timeout_seconds
                )
            except urllib.error.HTTPError as refusal:
                response = refusal
            with response:
                body = response.read().decode("utf-8-sig", "replace")
                return Response(
                    response.status,
                    body,
                    retry_after=response.headers.get("Retry-After"),
                )
        except (OSError, http.client.HTTPException) as failure:
            return Response(erro=f"{type(failure).__name__}: {failure}")
        except ValueError:
            # The exception's own message would quote the token.
            return Response(erro="the token cannot be sent in a header")


@dataclass(frozen=True)
class ApiClient:
    """Where the API and its token service are, and how to reach them."""

    api_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    transport: Transport = HttpTransport()
    rules: PaginationConfig = PaginationConfig()
    sleep: Callable[[float], None] = time.sleep

    def tries(
        self, request: Request, first_attempt: int = 1
    ) -> Iterator[tuple[int, Response]]:
        """Each try of a request with its number.

        The wait doubles after each try that fails, and is at least what the server asks for.
        """
        for attempt in range(first_attempt, self.rules.max_attempts + 1):
            answer = self.transport(request)
            yield attempt, answer
            if not answer.is_transient or attempt == self.rules.max_attempts:
                return
            usual = min(
                INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1), MAX_BACKOFF_SECONDS
            )
            self.sleep(
                max(usual, min(answer.requested_wait(), MAX_RETRY_AFTER_SECONDS))
            )

    def get(
        self, token: str, path: str, parameters: Mapping[str, object] | None = None
    ) -> Request:
        """The request for a path of the API."""
        return Request(f"{self.api_url}{path}", f"Bearer {token}", parameters or {})

    def page(
        self, token: str, path: str, filters: Mapping[str, str], page_no: int
    ) -> Request:
        """The request for one page of a listing."""
        paging = {PAGE_NUMBER_PARAM: page_no, PAGE_SIZE_PARAM: self.rules.page_size}
        return self.get(token, path, {**filters, **paging})

    def refresh(self, refresh_token: str) -> Response:
        """Trade a refresh token for new tokens. It may be good for one use, so there is one try."""
        login = base64.b64encode(
            f"{self.client_id}:{self.client_secret}".encode()
        ).decode()
        form = {"grant_type": "refresh_token", "refresh_token": refresh_token}
        return self.transport(Request(self.token_url, f"Basic {login}", form=form))
