"""Analyses of revenue, payers, payment behaviour and products."""
