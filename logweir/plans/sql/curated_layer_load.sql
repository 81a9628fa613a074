SELECT * FROM typed_delivery
