"""DataFrame -> DataFrame operators over listings, licences, reviews and features."""
