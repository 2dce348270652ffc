"""Mail services that tasks hand messages to."""

import smtplib
import ssl
from dataclasses import dataclass, field
from email.header import Header
from email.mime.text import MIMEText
from email.utils import formatdate
from functools import cached_property
from typing import NamedTuple, Protocol

from claimpost.sources.files import TaskFolder

# The service took the message; will never take it; may take it later; or did not say.
SENT = "sent"
REFUSED = "refused"
DEFERRED = "deferred"
UNCONFIRMED = "unconfirmed"


class Receipt(NamedTuple):
    """What came of one attempt to hand over a message."""

    result: str
    detail: str | None = None


@dataclass(frozen=True)
class Mail:
    """A plain-text message. Its ``key`` is the same in every attempt to send it."""

    key: str
    sender: str
    recipient: str
    subject: str
    body: str

    def as_bytes(self) -> bytes:
        message = MIMEText(self.body, "plain", "utf-8")
        message["From"] = self.sender
        message["To"] = self.recipient
        message["Subject"] = Header(" ".join(self.subject.splitlines()), "utf-8")
        message["Date"] = formatdate()
        message["Message-ID"] = f"<{self.key}@{self.sender.rpartition('@')[2]}>"
        return message.as_bytes(policy=message.policy.clone(linesep="\r\n"))


class MailService(Protocol):
    """Each task gets its own copy of a service, sends through it and closes it."""

    #: Whether handing over the same key twice still delivers one message.
    deduplicates: bool

    def send(self, mail: Mail) -> Receipt: ...

    def close(self) -> None: ...


@dataclass
class SpoolFolder:
    """A shared folder of ``.eml`` files, for a gateway that sends each file name once."""

    uri: str
    deduplicates = True

    @cached_property
    def _folder(self) -> TaskFolder:
        return TaskFolder(self.uri)

    def send(self, mail: Mail) -> Receipt:
        try:
            self._folder.put(f"{mail.key[-2:]}/{mail.key}.eml", mail.as_bytes())
        except OSError as error:
            return Receipt(DEFERRED, str(error))
        return Receipt(SENT)

    def close(self) -> None:
        """There is no connection to close."""


@dataclass
class SmtpRelay:
    """An SMTP server, reached over one TLS connection per task."""

    host: str
    port: int = 587
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60
    deduplicates = False
    _connection = None

    def send(self, mail: Mail) -> Receipt:
        try:
            self._connect()
        except OSError as error:
            self.close()
            return Receipt(DEFERRED, str(error))
        try:
            self._connection.sendmail(mail.sender, [mail.recipient], mail.as_bytes())
        except smtplib.SMTPRecipientsRefused as error:
            return self._declined(*error.recipients[mail.recipient])
        except smtplib.SMTPResponseException as error:
            return self._declined(error.smtp_code, error.smtp_error)
        except OSError as error:
            self.close()
            return Receipt(UNCONFIRMED, str(error))
        return Receipt(SENT)

    def close(self) -> None:
        if self._connection:
            self._connection.close()
            self._connection = None

    def _connect(self) -> None:
        if self._connection:
            return
        self._connection = smtplib.SMTP(
            self.host, self.port, timeout=self.timeout_seconds
        )
        self._connection.starttls(context=ssl.create_default_context())
        if self.user:
            self._connection.login(self.user, self.password)

    def _declined(self, code: int, reason: bytes) -> Receipt:
        if code >= 500:
            return Receipt(REFUSED, f"{code} {reason!r}")
        self.close()
        return Receipt(DEFERRED, f"{code} {reason!r}")
