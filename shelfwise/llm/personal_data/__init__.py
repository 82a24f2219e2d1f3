"""Detect and redact personal data (PII) using weak supervision, with no labeled examples.

Patterns generate candidate spans (``kinds``). Regex, gazetteer and context labelers vote on them
(``labelers``). Expectation-maximization estimates each labeler's reliability from their agreement,
and the resulting soft labels train a span classifier (``label_model``). The classifier's spans
supplement the validated email addresses, IP addresses, card numbers and phone numbers (``spans``).
"""
