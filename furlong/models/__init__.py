"""Fitted models. Predictive models are trained only on races before a cutoff date and evaluated on races after it."""
