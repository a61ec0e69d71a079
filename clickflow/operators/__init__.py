"""DataFrame-to-DataFrame operators: flattening, sessions, audits,
landing inventory and extreme readings."""
