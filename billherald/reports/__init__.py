"""Audits and analyses of source data, campaign audiences and message delivery."""
