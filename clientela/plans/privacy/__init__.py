"""Encryption, pseudonymization and hashing of personal data."""

from clientela.plans.privacy.jobs import (
    contact_encryption,
    education_attribute_load,
    pseudonymized_export,
)

__all__ = [
    "contact_encryption",
    "education_attribute_load",
    "pseudonymized_export",
]
