"""DataFrame-to-DataFrame operators.  None of them runs an action, so each
works on a batch table and on a stream alike unless its docstring says so."""
