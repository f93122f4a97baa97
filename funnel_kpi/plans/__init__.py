"""The reporting tables as DataFrame functions (``models``) and the runnable jobs built on them."""
