"""Column expressions shared by the operators."""

from leadflow.functions.text import (
    company_slug,
    email_domain,
    first_name,
    last_name,
    money_text,
    normalize_profile_link,
    null_tokens_to_null,
    py_strip,
)

__all__ = [
    "company_slug",
    "email_domain",
    "first_name",
    "last_name",
    "money_text",
    "normalize_profile_link",
    "null_tokens_to_null",
    "py_strip",
]
