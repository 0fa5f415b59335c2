"""The layout of a bank statement export."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StatementFormat:
    """Charset, preamble, header names, date pattern and money type of a statement export.

    The defaults describe the German online-banking CSV export the jobs were written for:
    ISO-8859-1 text, 13 preamble lines, ``;`` separated fields quoted with ``"``.
    """

    charset: str = "ISO-8859-1"
    skip_lines: int = 13
    date_pattern: str = "dd.MM.yyyy"
    money_type: str = "decimal(9,2)"
    # Header names of the bank export, matched case-insensitively; the currency column
    # name appears twice, at zero-based positions 6 (balance) and 8 (amount).
    booking_date: str = "Buchung"
    value_date: str = "Valuta"
    counterparty: str = "Auftraggeber/Empfänger"
    posting_text: str = "Buchungstext"
    memo: str = "Verwendungszweck"
    balance: str = "Saldo"
    amount: str = "Betrag"
    currency: str = "Währung"
    balance_currency_pos: int = 6
    amount_currency_pos: int = 8

    def named_columns(self) -> dict[str, str]:
        """Output column -> header name, for the columns bound by name."""
        return {
            "booking_date": self.booking_date,
            "value_date": self.value_date,
            "counterparty": self.counterparty,
            "posting_text": self.posting_text,
            "memo": self.memo,
            "balance": self.balance,
            "amount": self.amount,
        }


DEFAULT_FORMAT = StatementFormat()

# The nine text columns of a statement record, in export order.
RECORD_COLUMNS = (
    "booking_date",
    "value_date",
    "counterparty",
    "posting_text",
    "memo",
    "balance",
    "balance_currency",
    "amount",
    "amount_currency",
)
