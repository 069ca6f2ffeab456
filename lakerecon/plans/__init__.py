"""Plans that connect operators to inputs and state, and decide which steps to materialize."""
