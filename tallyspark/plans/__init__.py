"""The analytics, as DataFrame -> DataFrame functions over typed tables or raw lines."""
